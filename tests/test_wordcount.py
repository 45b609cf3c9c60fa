from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import tokenize
from tessera.plans import wordcount as wc
from tessera.sources import write_dated_text
from tests.conftest import assert_same_rows, duck_over


def test_tokenize_java_split_rules(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty",)], "value string")
    got = [r[0] for r in df.select(tokenize("value")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"]]


@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_landing_word_count_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = wc.landing_word_count(spark, folder)
    assert_same_rows(got, duck_over(folder).sql(wc.LANDING_WORD_COUNT_SQL), ["word", "n"])


def test_dated_folder_written_once(spark, sf_dir, tmp_path):
    prefix = str(tmp_path / "wc_")
    got = wc.landing_word_count_dated(spark, sf_dir, prefix=prefix, run_date=dt.date(2026, 3, 31))
    assert (tmp_path / "wc_2026-03-31").is_dir()
    assert_same_rows(got, duck_over(sf_dir).sql(wc.LANDING_WORD_COUNT_SQL), ["word", "n"])
    with pytest.raises(Exception):
        wc.landing_word_count_dated(spark, sf_dir, prefix=prefix, run_date=dt.date(2026, 3, 31))


def test_request_word_count_day_from_millis(spark, sf_dir, tmp_path):
    millis = 1_774_915_200_000 - 1  # one millisecond before 2026-03-31T00:00Z
    got = wc.daily_request_word_count_folder(spark, sf_dir, prefix=str(tmp_path / "r_"), clock_millis=millis)
    assert {r["day"] for r in got.select("day").distinct().collect()} == {"2026-03-30"}
    assert_same_rows(got.select("word", "n"), duck_over(sf_dir).sql(wc.DESCRIPTION_WORD_COUNT_SQL))
    assert got.where(F.col("n") <= 0).count() == 0


def test_request_word_count_default_day_matches_sql(spark, sf_dir):
    got = wc.daily_request_word_count_folder(spark, sf_dir)
    assert_same_rows(got, duck_over(sf_dir).sql(wc.DAILY_REQUEST_WORD_COUNT_FOLDER_SQL), ["day", "word", "n"])


def test_words_with_line_breaks_and_backslashes_come_back(spark, tmp_path):
    # Made-up words for the test.
    words = ["a\nb", "a\r\nb", "a\\nb", "\\", "\\\n", "\\\\n", "a\u2028b", "x,(1)", "", "\n"]
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    path = write_dated_text(counts, str(tmp_path / "words_"), "2024-01-01")
    assert {tuple(r) for r in wc.read_back_counts(spark, path).collect()} == {(w, i) for i, w in enumerate(words)}
