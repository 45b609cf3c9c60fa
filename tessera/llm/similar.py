"""Exact Jaccard join of word shingle sets, and the groups that its links make.

Sets of like sizes agree by the pigeonhole principle: the hashes of all shingles are split into m
segments, the same way for all sets of a size band.  If two sets are similar enough to link, at most
H shingles are in one of them only, so at least m - H segments hold the same shingles in both.  Each
set is indexed by its segments, each as one number, and only sets that share a number are compared,
exactly, from their texts.

Each set needs only part of its segments for that: if all sets put their segments in one order, by what
these hold, the first d + 1 of each suffice for two sets that differ in d shingles.  Segments with many
shingles come first, since those with few are shared by chance; ``allocate`` picks the number of segments
with the least expected cost.  A set whose shingles fall into fewer than d + 1 segments is indexed by all
of them and by their one-deletion neighbourhoods (a segment without any one of its shingles).

Documents with equal sets are one class, and only classes are joined.  Classes are first compared
with the smallest one that shares a segment, which links nearly all of a group of near copies at a
cost that grows with its size.  Where a segment still joins several groups, rounds compare its classes
with a few of them, other ones each time, and merge the groups that link.  Once a round links few of
the groups, the members of different groups that are left are all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import erf, exp, lgamma, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import as_bytes, mix, window_hashes, word_hashes
from tessera.session import fresh_dir, small_batches
from tessera.sources import read_parquet_table

#: Expected cost of an index entry for a segment with one shingle, in entries for large segments; each
#: further shingle takes a factor of eight from it.
POOR_COST = 30
#: Classes of each index number that a round compares the others with.
PIVOTS = 4
#: Rounds end once one finds fewer links than this share of the groups that are left: merging a quarter of
#: the groups leaves over half of the pairs, so another round costs more than it saves.
LEAST_MERGED = 0.25
#: 64-bit words of the parity sketch, which bounds from below how many shingles two sets differ in.
SKETCH_WORDS = 16
#: Bits of the map that keeps texts without a candidate pair out of the shuffle.
FILTER_BITS = 1 << 25
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(data: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingle hashes of a text, ignoring the case of A to Z; short texts are one shingle."""
    words = word_hashes(_LOWER[data])
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


class Band:
    """How sets of one range of sizes are split into segments."""

    def __init__(self, number: int, percent: int):
        self.number, self.percent = number, percent
        grow = 100 / percent
        self.least, self.most = int(grow ** number), int(grow ** (number + 1)) + 1
        self.segments = self.allocate()

    def differ(self, size: int) -> int:
        """The most shingles that a set of this size differs in from one of the band that it links with."""
        other = min(self.most, size * 100 // self.percent)
        return (100 - self.percent) * (size + other) // (100 + self.percent) if other >= self.least else 0

    def allocate(self) -> int:
        """The number of segments: more of them are smaller, fewer leave less choice of large ones."""
        size, least = (self.least + self.most) // 2, self.differ(self.most) + 1
        needed = self.differ(size) + 1

        def cost(m: int) -> float:
            mean, left, total = size / m, float(needed), 0.0
            shares = [exp(k * log(mean) - mean - lgamma(k + 1)) for k in range(40)]
            for k in range(39, 0, -1):
                taken = min(left, m * shares[k])
                left, total = left - taken, total + taken * (1 + POOR_COST / 8 ** (k - 1))
            empty = m * shares[0]
            short = 0.5 * (1 - erf((m - needed + 0.5 - empty) / sqrt(2 * empty * (1 - shares[0]) + 1e-9)))
            return total + short * (size + POOR_COST * m)
        return min(sorted({int(least * (1 + i / 20)) for i in range(41)}), key=cost)

    def index(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers that a set is found by among the sets of this band."""
        differ = self.differ(len(hashes))
        if not differ:
            return hashes[:0]  # Only equal sets link, and those are one class already.
        salt = np.uint64(2 * self.number + 1)
        place = mix(hashes ^ salt) % np.uint64(self.segments)
        order = np.argsort(place, kind="stable")
        place, values = place[order], mix(hashes[order] * salt)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(self.segments)))
        sizes = np.diff(np.r_[starts, len(place)])
        sums = np.add.reduceat(values, starts)
        whole = mix(sums + place[starts] * salt)
        if len(whole) > differ:
            return whole[np.lexsort((whole, -sizes))[:differ + 1]]
        # Two such sets may agree in no segment.  A segment that holds a shingle of both then takes two
        # differences, unless one is the other's neighbour, and any other segment takes one.
        several = np.repeat(sizes, sizes) > 1
        keys = [whole, mix(np.repeat(sums, sizes) - values + place * salt)[several]]
        if len(whole) < differ:
            keys.append(mix(np.array([self.number], np.uint64)))
        return np.concatenate(keys)


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> Band:
    return Band(number, percent)


def index_numbers(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set in its own band and in the next, whose smaller sets it can link with."""
    if not len(hashes):
        return hashes
    own = int(np.log(len(hashes)) / np.log(100 / percent) + 1e-9)
    while band(own, percent).least > len(hashes):
        own -= 1
    while band(own + 1, percent).least <= len(hashes):
        own += 1
    return np.unique(np.concatenate([band(k, percent).index(hashes) for k in (own, own + 1)]))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles in each of 1024 places."""
    counts = np.bincount((hashes >> np.uint64(20)).astype(np.int64) & (64 * SKETCH_WORDS - 1), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def set_hash(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart, as two signed numbers."""
    return tuple(int(mix(hashes ^ np.uint64(i)).sum().view(np.int64)) for i in (1, 2))


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """For each row of ``id, text``: its set's size, a 128-bit hash of the set and its sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                hashes = shingles(as_bytes(text), size)
                found.append((len(hashes), *set_hash(hashes), sketch(hashes)))
            lengths, set_a, set_b, sketches = zip(*found) if found else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (lengths, set_a, set_b)), pa.array(sketches, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.mapInArrow(describe, "id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def index_entries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``number, id, near``: what the sets of ``id, text`` are found by.

    Of equal sets that one task reads only the first is indexed, so a text with very many copies
    brings at most one set of entries from each task.  Likewise, an entry whose number the task has
    just met names the set that it met it with in ``near``, so only few entries of a number that a
    large group shares are without one, and only those have to come together.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known_numbers, known_ids = set(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, numbers = [], []
                rows = batch.slice(at, 1000)
                for key, text in zip(rows.column("id").to_pylist(), rows.column("text")):
                    hashes = shingles(as_bytes(text), size)
                    if (known := set_hash(hashes)) not in seen:
                        seen.add(known)
                        ids.append(key)
                        numbers.append(index_numbers(hashes, percent).view(np.int64))
                if not ids:
                    continue
                entries, owners = np.concatenate(numbers), np.repeat(np.array(ids, np.int64), [len(x) for x in numbers])
                # The first owner of each number, those of earlier rows before those of these rows.
                every, owner = np.r_[known_numbers, entries], np.r_[known_ids, owners]
                distinct, first, which, n = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
                near = owner[first][which[len(known_numbers):]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entries), pa.array(owners), pa.array(near, mask=near == owners)], names=["number", "id", "near"])
                # Numbers that several sets share are few; the others are forgotten.
                known_numbers, known_ids = distinct[n > 1], owner[first][n > 1]

    return docs.where("id is not null").mapInArrow(index, "number long, id long, near long")


def may_link(one: str, two: str, percent: int) -> Column:
    """False if the sketches of two sets prove that they differ in too many shingles to link."""
    total = F.col(f"{one}.n_shingles") + F.col(f"{two}.n_shingles")
    parities = F.zip_with(f"{one}.sketch", f"{two}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return (100 + percent) * F.aggregate(parities, F.lit(0), lambda x, y: x + y) <= (100 - percent) * total


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id may be among ``ids``: all of those, and few others.

    The ids set bits of a map of fixed size (4 MB), which every task gets, so that other texts need not
    be shuffled.  With far more than ``FILTER_BITS`` ids the map fills up and lets all texts pass.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    maps = (ids.select(F.shiftright(place("id"), 15).alias("part"), place("id").bitwiseAND(F.lit(32767)).alias("bit"))
               .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = place("id").bitwiseAND(F.lit(32767))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.join(F.broadcast(maps), F.shiftright(place("id"), 15) == F.col("part"))
                .where(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1).select("id", "text"))


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, computed from their texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, None
        for batch in batches:
            good = []
            for one, two in zip(batch.column("text_a"), batch.column("text_b")):
                if two != last:
                    last, other = two, shingles(as_bytes(two), size)
                own = shingles(as_bytes(one), size)
                common = len(np.intersect1d(own, other, assume_unique=True))
                good.append(100 * common >= percent * (len(own) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    one, two = (texts_of(docs, pairs.select(F.col(x).alias("id"))).toDF(x, f"text_{x}") for x in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that links lead to, for every id that has a link.

    Each round takes the smallest label among the neighbours and then that label's own label, so
    long chains shorten by half; rounds go through written tables and end when no label changes.
    """
    spark = links.sparkSession

    def written(table: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, "components")
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = written(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearest = labels.join(near, "id").select("id", F.least("component", "near").alias("near"), "component")
        ahead = labels.select(F.col("id").alias("near"), F.col("component").alias("ahead"))
        following = written(nearest.join(ahead, "near").select("id", F.least("near", "ahead").alias("component"), F.col("component").alias("before")))
        labels = following.select("id", "component")
        if following.where("component <> before").isEmpty():
            return labels


def across_groups(entries: DataFrame) -> DataFrame:
    """The rows of ``number, class, component`` whose number joins classes of several groups."""
    several = entries.groupBy("number").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return entries.join(several.select("number"), "number", "left_semi").distinct()


def pivot_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """Each class with PIVOTS classes of its number, if those are in other groups: ``a, b``, a > b.

    All numbers prefer the same classes, which change with each turn, so a class meets few different ones.
    """
    picked = F.array(*(F.min_by(F.struct("class", "component"), F.xxhash64("class", F.lit(turn * PIVOTS + i))) for i in range(PIVOTS)))
    pivots = entries.groupBy("number").agg(F.array_distinct(picked).alias("pivots"))
    met = entries.join(pivots, "number").select("class", F.explode(F.filter("pivots", lambda p: p["component"] != F.col("component"))).alias("pivot"))
    return met.select(F.greatest("class", "pivot.class").alias("a"), F.least("class", "pivot.class").alias("b")).distinct()


def plausible(pairs: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that sketches don't rule out."""
    return (pairs.join(traits.alias("one"), F.col("a") == F.col("one.id")).join(traits.alias("two"), F.col("b") == F.col("two.id"))
                 .where(may_link("one", "two", percent)).select("a", "b").distinct())


def pairs_across(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` of classes in different groups that share a number and that sketches don't rule out."""
    one, two = entries.alias("one"), entries.alias("two")
    apart = (F.col("one.number") == F.col("two.number")) & (F.col("one.component") < F.col("two.component"))
    return (one.join(two, apart & may_link("one", "two", percent))
               .select(F.greatest("one.class", "two.class").alias("a"), F.least("one.class", "two.class").alias("b")).distinct())


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by the links between their sets of ``size``-word shingles.

    Two documents link if their Jaccard similarity is at least ``percent`` in a hundred.  Returns
    ``id, n_shingles, component_id``, the smallest id that links lead to.  Texts without a word, null
    ones included, link with nothing.  Repeated rows give a row each; rows with a null key keep a null
    component.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "similar")

    def written(name: str, table: DataFrame) -> DataFrame:
        with small_batches(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = written("sets", describe_sets(texts, size))
    named = sets.where("n_shingles > 0 and id is not null")
    classes = written("classes", named.groupBy("set_a", "set_b").agg(F.min("id").alias("class")))
    members = written("members", named.join(classes, ["set_a", "set_b"]).select("id", "class").distinct())
    traits = sets.select("id", "n_shingles", "sketch")

    # Every set is compared with one that it shares a number with: the one that its task has met, or
    # else the first of those that are left.  Only the latter have to come together.
    left = F.when(F.col("near").isNotNull(), F.col("id"))
    first = F.coalesce("near", F.min("id").over(Window.partitionBy("number", left)))
    met = written("met", index_entries(texts, size, percent)
                  .select("number", "id", first.alias("first"), F.col("near").isNotNull().alias("in_task")).where("id <> first"))
    pairs = (met.select("id", "first").distinct()
                .join(members.select("id", F.col("class").alias("x")), "id")
                .join(members.select(F.col("id").alias("first"), F.col("class").alias("y")), "first")
                .where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    candidates = written("candidates", plausible(pairs, traits, percent))
    # A key that several texts share stands for all of them, so it links their classes.
    shared = members.where("id <> class").join(classes.select(F.col("class").alias("id")), "id", "left_semi").toDF("a", "b")
    links = written("links", verified(candidates, texts, size, percent).union(shared))
    grouped = components(links)

    # What is left: numbers that sets of several groups share.
    # The first set of a number has been compared with all others unless tasks have met some of them.
    firsts = met.where("not in_task").select("number", F.col("first").alias("id")).join(met.where("in_task"), "number", "left_semi")
    entries = (met.select("number", "id").union(firsts.distinct()).join(members, "id")
                  .join(grouped.withColumnRenamed("id", "class"), "class", "left")
                  .select("number", "class", F.coalesce("component", "class").alias("component")))
    still_open = written("open-0", across_groups(entries))
    tested, added, number = candidates, 0, 0
    while groups := still_open.select("component").distinct().count():
        number += 1
        pairs = plausible(pivot_pairs(still_open, number), traits, percent).join(tested, ["a", "b"], "left_anti")
        pairs = written(f"pairs-{number}", pairs)
        found = written(f"links-{number}", verified(pairs, texts, size, percent))
        tested, links, linked = tested.union(pairs), links.union(found), found.count()
        added += linked
        if linked:
            of = still_open.select("class", "component").distinct()
            moved = components(found.join(of.toDF("a", "x"), "a").join(of.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
            relabelled = (still_open.join(moved.toDF("component", "now"), "component", "left")
                                    .select("number", "class", F.coalesce("now", "component").alias("component")))
            still_open = written(f"open-{number}", across_groups(relabelled))
        if linked < LEAST_MERGED * groups:
            rest = written("rest", pairs_across(still_open.join(traits.withColumnRenamed("id", "class"), "class"), percent)
                                   .join(tested, ["a", "b"], "left_anti"))
            found = written("rest-links", verified(rest, texts, size, percent))
            links, added = links.union(found), added + found.count()
            break
    if added:
        grouped = components(links)

    of_class = classes.join(grouped.withColumnRenamed("id", "class"), "class", "left").select("set_a", "set_b", F.coalesce("component", "class").alias("component"))
    return (sets.join(of_class, ["set_a", "set_b"], "left")
                .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all ``documents`` that share 85 in a hundred of their four-word shingles."""
    groups = similar_groups(read_parquet_table(spark, folder, "documents"), size=4, percent=85)
    return groups.withColumnRenamed("id", "doc_id")
