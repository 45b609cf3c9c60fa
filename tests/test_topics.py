from __future__ import annotations

import pytest

from tessera.operators import topics as tp
from tessera.plans import topics
from tests.conftest import assert_same_rows, duck_over

SQL_CASES = [
    (topics.decode_topic_records, topics.DECODE_TOPIC_RECORDS_SQL),
    (topics.batch_offset_ranges, topics.BATCH_OFFSET_RANGES_SQL),
    (topics.parse_offset_log, topics.PARSE_OFFSET_LOG_SQL),
    (topics.latest_offsets_from_log, topics.LATEST_OFFSETS_FROM_LOG_SQL),
    (topics.offset_log_consistency, topics.OFFSET_LOG_CONSISTENCY_SQL),
    (topics.assigned_partition_replay, topics.ASSIGNED_PARTITION_REPLAY_SQL),
    (topics.publish_account_changes, topics.PUBLISH_ACCOUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_topic_job_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_over(folder).sql(sql))


def test_offset_log_separators_and_bounds(spark):
    log = spark.createDataFrame([(1, "t,0,1,2"), (2, "t 0 2 5 "), (3, "t, 1 ,0,3")], "line_no bigint, value string")
    parsed = tp.parse_offset_log(log)
    got = {(r.topic, r.partition): (r.position, r.from_position) for r in tp.latest_offsets(parsed).collect()}
    assert got == {("t", 0): (5, 2), ("t", 1): (3, 0)}


def test_offset_log_strict_and_lenient(spark):
    log = spark.createDataFrame([(1, "t,0,1"), (2, "t,x,1,2")], "line_no bigint, value string")
    assert [tuple(r) for r in tp.parse_offset_log(log, lenient=True).orderBy("line_no").collect()] == [
        (1, "t", 0, 1, None), (2, "t", None, 1, 2)]
    with pytest.raises(Exception):
        tp.parse_offset_log(log).collect()


def test_offset_ranges_of_one_batch(spark):
    recs = spark.createDataFrame([("t", 0, 53), ("t", 0, 54), ("t", 0, 54)], "topic string, partition int, offset bigint")
    r = tp.offset_ranges(recs).first()
    assert (r.from_offset, r.until_offset, r.records) == (53, 55, 2)


def test_publish_reads_back_every_row(spark, sf_dir, tmp_path):
    got = topics.publish_account_changes(spark, sf_dir, path=str(tmp_path / "out"))
    n = spark.read.parquet(f"{sf_dir}/account_snapshot.parquet").count()
    assert got.count() == n
    assert got.where("key is not null or topic <> 'account_out'").count() == 0
