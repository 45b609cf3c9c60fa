"""Each operator against a plain computation, on small invented rows with nulls, copies and odd texts."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import chunks, digests, lines, packing, quality, similar, token_store, warc
from tessera.llm.tokens import default_vocabulary, encoder
from tessera.session import shared_dir

WORDS = "river stone (amber) lantern's Étude quiet 42 harbour, moss <|endoftext|> signal ".split()
SCHEMA = "doc_id long, text string, source string, score int"


def text(seed: int, n: int) -> str:
    return " ".join(WORDS[i] + str(i % 3) for i in np.random.default_rng(seed).integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def rows():
    base = text(1, 300)
    return [(1, base, "a", 1), (2, base, "b", None), (3, base + " extra end", "c", 1), (4, None, "a", 1), (5, "", None, 1),
            (6, " \n\t ", "a", 1), (7, "one two", "a", 1), (8, "ONE two", "d", 1), (9, "x" * 5000, "a", 1), (10, text(2, 6000), "e", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def whole_ids(body):
    return np.array(encoder(default_vocabulary()).library.encode(body or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_chunked_ids_equal_whole_ids(docs, rows):
    got = {r.doc_id: (bytes(r.ids), r.decoded) for r in chunks.encode_documents(docs, decode=True).collect()}
    library = encoder(default_vocabulary()).library
    for key, body, *_ in rows:
        ids = whole_ids(body)
        assert got[key] == (ids, library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False))


def test_store_gives_back_every_document(spark, docs, rows, tmp_path):
    more = docs.union(spark.createDataFrame([(None, "no key", "a", 1), (7, "second row of seven", "a", 1)], SCHEMA))
    token_store.write_store(more, str(tmp_path / "s"), shards=3, bucket_keys=4)
    keys = more.select("doc_id").distinct().union(spark.createDataFrame([(999,)], "doc_id long"))
    found = sorted(token_store.read_store(keys, str(tmp_path / "s")).collect(), key=lambda r: r.start)
    assert len(found) == len(rows) + 2 and found[0].doc_id is None
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    bodies = {r[0]: r[1] for r in rows if r[0] != 7}
    assert all(bytes(r.ids) == whole_ids(bodies[r.doc_id]) + b"\1\0\0\0" for r in found if r.doc_id in bodies)


def test_packing_leaves_no_gap(docs, rows):
    packed = packing.pack_documents(docs, capacity=128).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids = whole_ids(dict((x[0], x[1]) for x in rows)[r.doc_id]) + b"\1\0\0\0"
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)])
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 128 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(by_sequence) <= -(-sum(r.length for r in packed) // 128) + 1


def all_pairs_groups(rows, size, percent):
    """Set sizes and groups, from the intersection of every two sets."""
    sets = {}
    for key, body, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    for a, one in sets.items():
        for b, two in sets.items():
            if a < b and one and 100 * (common := len(one & two)) >= percent * (len(one) + len(two) - common):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {k: (len(s), top(k)) for k, s in sets.items()}


def test_similar_groups_equal_all_pairs(spark, docs, rows):
    many = rows + [(100 + i, " ".join(text(3, 200).split()[i:]), "a", 1) for i in range(0, 120, 4)]
    got = similar.similar_groups(spark.createDataFrame(many, SCHEMA)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == all_pairs_groups(many, 5, 80)


def test_large_group_of_borderline_copies(spark):
    draw = np.random.default_rng(11)
    made = []
    for base in range(3):
        words = [f"w{x}" for x in draw.integers(0, 5000, 200)]
        for i in range(250):
            # From nearly the same text to one that is like few others.
            changed = set(draw.choice(200, draw.integers(1, 9), replace=False).tolist())
            made.append((1000 * base + i, " ".join(f"n{draw.integers(0, 10**6)}" if at in changed else w for at, w in enumerate(words)), "a", 1))
    expected = all_pairs_groups(made, 4, 85)
    assert len({group for _, group in expected.values()}) > 10
    got = similar.similar_groups(spark.createDataFrame(made, SCHEMA).repartition(16), size=4, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == expected


def test_lines_on_many_sites_go(spark):
    notice = "All rights reserved."
    made = [(i, f"own line {i} with some words\n{notice}\nlast line {i} of it", f"s{i % 6}", 1) for i in range(12)] + [(50, None, "s1", 1), (51, notice, "s1", 1)]
    made += [(52, f"{notice}\nshort\n{notice}", "s2", 1), (53, f"\n{notice}\n ", "s2", 1)]
    docs = spark.createDataFrame(made, SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_boilerplate(docs).collect()}
    assert got[3] == ("own line 3 with some words\nlast line 3 of it", 1)
    assert got[50] == (None, 0) and got[51] == ("", 1) and got[52] == ("short", 2) and got[53] == ("", 1)
    kept = corpus_pipeline.remove_shared_lines(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "").collect()
    assert {r.doc_id for r in kept} == {*range(12), 50, 52}


def test_near_copies_keep_their_lines(spark):
    made = np.random.default_rng(5).integers(0, 5000, (30, 12))
    body = [" ".join(f"w{x}" for x in line) for line in made]
    copies = [(i, "\n".join(line + " changed" * (i > 0 and at in (i, i + 12)) for at, line in enumerate(body)), f"s{i % 8}", 1) for i in range(16)]
    notice = "All rights reserved."
    pages = [(100 + i, f"{text(50 + i, 40)}\n{notice}", f"s{i % 8}", 1) for i in range(16)]
    docs = spark.createDataFrame([(k, f"{t}\n{notice}", *rest) for k, t, *rest in copies] + pages, SCHEMA)
    cleaned = lines.remove_boilerplate(docs)
    got = {r.doc_id: (r.text, r.n_removed) for r in cleaned.collect()}
    assert all(got[k] == (t, 1) for k, t, *_ in copies)
    assert all(got[k] == (t.removesuffix(f"\n{notice}"), 1) for k, t, *_ in pages)
    kept = corpus_pipeline.keep_one_of_similar(spark, cleaned, "").where("doc_id < 100").collect()
    assert [r.doc_id for r in kept] == [0]


def test_notices_leave_pages_that_consist_mostly_of_them(spark):
    licence = "\n".join(f"clause {i} of the licence grants use number {i * i} to all" for i in range(12))
    own = [" ".join(f"p{i}x{j}" for j in range(25)) for i in range(60)]
    pages = spark.createDataFrame([(i, f"{own[i]}\n{licence}", f"s{i % 20}", 1) for i in range(60)], SCHEMA)
    assert {r.doc_id: (r.text, r.n_removed) for r in lines.remove_boilerplate(pages).collect()} == {i: (own[i], 12) for i in range(60)}


def test_columns_with_clashing_names_stay(spark):
    names = ["_text", "_key", "_shared", "_lowered", "score", "n_words", "bits", "failed", "n_removed", "component", "line"]
    made = [(i, text(i, 60 + i).replace("<|endoftext|>", "tide"), "en", f"s{i}", 0, *(f"{n}{i}" for n in names)) for i in range(12)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    expected = {r[0]: r[5:] for r in made}
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.apply_quality_rules, corpus_pipeline.remove_shared_lines, corpus_pipeline.keep_one_of_similar):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        rows = got.collect()
        assert rows and all(tuple(r)[5:] == expected[r.doc_id] for r in rows)
    for apply in (chunks.encode_documents, digests.with_digests):
        assert {r.doc_id: r["_text"] for r in apply(docs).collect()} == {k: v[0] for k, v in expected.items()}


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_language, corpus_pipeline.apply_quality_rules, corpus_pipeline.pack_sequences])
def test_pipeline_stages_hand_texts_to_python_in_small_batches(spark, stage):
    def with_batch_size(batches):
        for batch in batches:
            yield batch.set_column(0, "doc_id", pa.array([batch.num_rows] * batch.num_rows, pa.int64()))

    docs = spark.createDataFrame([(i, text(i, 60), "en") for i in range(2500)], "doc_id long, text string, lang string").coalesce(1)
    got = stage(spark, docs.mapInArrow(with_batch_size, docs.schema), "")
    assert {r.doc_id for r in got.select("doc_id").distinct().collect()} == {500, 1000}


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_language, corpus_pipeline.apply_quality_rules])
def test_stages_that_only_drop_documents_leave_no_copy_of_the_texts(spark, stage):
    def stored():
        return sum(path.stat().st_size for path in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))

    draw = np.random.default_rng(3)
    made = [(i, " ".join(f"{w}{n}" for w, n in zip(text(i, 200).replace("<|endoftext|>", "tide").split(), draw.integers(0, 10**6, 200))), "en") for i in range(500)]
    docs, before = spark.createDataFrame(made, "doc_id long, text string, lang string"), stored()
    assert stage(spark, docs, "").count() > 400
    assert stored() - before < sum(len(body) for _, body, _ in made) / 20


def test_packing_stage_leaves_few_words_in_memory(spark):
    most, path = corpus_pipeline.PACKING_WORDS, default_vocabulary()
    letters = np.array(list("abcdefghijklmnop"))
    words = ["".join(letters[[i >> shift & 15 for shift in range(0, 20, 4)]]) for i in range(most + 20_000)]
    made = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert sum(r.length for r in corpus_pipeline.pack_sequences(spark, made, "").collect()) == len(whole_ids(" ".join(words))) // 4 + 1

    def remembered(batches):
        for _ in batches:
            time.sleep(0.1)  # so that every worker process gets a task
            yield pa.RecordBatch.from_arrays([pa.array([len(encoder(path, most).words)])], names=["n"])

    assert max(r.n for r in spark.range(0, 24, 1, 24).mapInArrow(remembered, "n long").collect()) == most


def test_noise_and_unknown_languages_go(spark):
    words = {"en": "the river and stone were quiet under their old lantern".split(), "de": "der fluss und die steine waren still unter ihrer laterne".split()}
    draw = np.random.default_rng(7)
    made = [(i, " ".join(draw.choice(words[name], 60)), name if i % 5 else None) for i, name in enumerate(["en", "de"] * 60)]
    # Made up for the test: random letters, and a sentence in a language that no text is labelled with.
    odd = [(200, "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz "), 300)), None), (201, "Тихая река текла мимо старых камней. " * 3, None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(made + odd, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: ["en", "de"][i % 2] for i in range(120)}


def test_quality_ledger_and_ablations(spark, docs):
    ledger = quality.quality_ledger(docs).cache()
    got = {r.doc_id: r for r in ledger.collect()}
    assert got[4].n_words == 0 and got[7].n_words == 2 and got[7].failed & 1
    stutter = spark.createDataFrame([(1, "word " * 40, "a", 1)], SCHEMA)
    assert quality.quality_ledger(stutter).where(~quality.passes("1")).count() == 1
    few = next(r for r in quality.ablations(ledger, "1").collect() if r.rule == "few_words")
    assert few.rejected == sum(r.n_words < 10 for r in got.values())


def test_digests(docs, rows):
    got = {r.doc_id: r for r in digests.compare_with_edits(docs).collect()}
    assert set(got) == {r[0] for r in rows} and got[1].fingerprint == got[2].fingerprint and got[2].near_next == 1
    first, last = rows[-1][1], rows[0][1]
    cut = len(last) // 3
    assert got[1].edited_sha256 == hashlib.sha256((last[:-cut] + first[:cut]).encode()).hexdigest()


def test_archive_round_trip(spark, tmp_path):
    page = "<p>" + "same page " * 30
    pages = spark.createDataFrame([(3, "u3", page), (1, "u\n1", page), (2, None, None), (4, "u4", "é"), (5, "u5", "é")], "page_id long, url string, html string")
    catalog = warc.write_archive(pages, str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_records(catalog, str(tmp_path / "w")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[1].payload).decode() == page and got[3].payload_bytes == len(page)


@pytest.mark.parametrize("apply", [
    chunks.encode_documents, packing.pack_documents, similar.similar_groups, lines.remove_boilerplate,
    quality.quality_ledger, digests.compare_with_edits])
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0
