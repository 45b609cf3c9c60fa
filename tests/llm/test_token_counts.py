"""Token counts against the library's own encoding of whole texts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import token_counts

PARTS = [" ", "  ", "\n", "\t", "\r\n", "▁", "a", "the", "river", "</s>", "<s>", "中文", "é", "é", "　", "\0", "😀", "0", "12", ");", "."]


@pytest.fixture(scope="module")
def counter():
    return token_counts.piece_counter(token_counts.default_model())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join) | st.text(max_size=30))
def test_pieces_of_pretokens_add_up(text):
    counter = token_counts.piece_counter(token_counts.default_model())
    assert counter.cuts
    assert sum(counter.pieces(counter.units(text))) == len(counter.library.encode(text))


@pytest.mark.parametrize("known", [0, 3, 100_000])
def test_counts_per_row(spark, counter, known):
    texts = [None, "", " ", "one two two", "one two two", "long" * 3000, "two  spaces\n\nand lines ", "quiet river " * 4000]
    rows = [(i % 7 if i != 2 else None, text, i, "x") for i, text in enumerate(texts)]
    # Columns with the names that the result and the operator's own steps use.
    docs = spark.createDataFrame(rows, "doc_id long, body string, n_tokens int, short string")
    got = token_counts.count_tokens(docs, text="body", known=known).collect()
    want = [(key, len((text or "").encode()), len(counter.library.encode(text or ""))) for key, text, *_ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_equal_rows_keep_a_row_each(spark):
    docs = spark.createDataFrame([(1, "same text")] * 3 + [(1, "other")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in token_counts.count_tokens(docs).collect()) == [1, 2, 2, 2]


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
