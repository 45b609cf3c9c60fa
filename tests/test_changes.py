from __future__ import annotations

import pytest

from tessera.plans import changes as ch
from tests.conftest import assert_same_rows, duck_over

SQL_CASES = [
    (ch.classify_change_messages, ch.CLASSIFY_CHANGE_MESSAGES_SQL),
    (ch.after_image_columns, ch.AFTER_IMAGE_COLUMNS_SQL),
    (ch.conform_account_images, ch.CONFORM_ACCOUNT_IMAGES_SQL),
    (ch.flag_change_deletes, ch.FLAG_CHANGE_DELETES_SQL),
    (ch.apply_changes_to_accounts, ch.APPLY_CHANGES_TO_ACCOUNTS_SQL),
    (ch.account_state_as_of, ch.ACCOUNT_STATE_AS_OF_SQL),
    (ch.deleted_accounts_report, ch.DELETED_ACCOUNTS_REPORT_SQL),
    (ch.upsert_accounts_full_images, ch.UPSERT_ACCOUNTS_FULL_IMAGES_SQL),
    (ch.changes_per_table_daily, ch.CHANGES_PER_TABLE_DAILY_SQL),
    (ch.late_change_records, ch.LATE_CHANGE_RECORDS_SQL),
    (ch.duplicate_messages, ch.DUPLICATE_MESSAGES_SQL),
    (ch.top_changed_accounts, ch.TOP_CHANGED_ACCOUNTS_SQL),
    (ch.json_lines_field_census, ch.JSON_LINES_FIELD_CENSUS_SQL),
    (ch.change_field_extract, ch.CHANGE_FIELD_EXTRACT_SQL),
    (ch.quarantine_by_status_daily, ch.QUARANTINE_BY_STATUS_DAILY_SQL),
    (ch.field_update_frequency, ch.FIELD_UPDATE_FREQUENCY_SQL),
    (ch.render_change_values, ch.RENDER_CHANGE_VALUES_SQL),
    (ch.parse_change_envelopes, ch.PARSE_CHANGE_ENVELOPES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_change_job_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_over(folder).sql(sql))


def test_lag_quantiles_within_one_percent_of_rank(spark, sf_dir):
    import bisect

    delays = duck_over(sf_dir).sql(ch.CHANGE_MESSAGES_SQL + """
        SELECT "partition", date_diff('microsecond', op_ts, "timestamp") / 1e6 AS d
        FROM routed WHERE status = 'change' AND op_ts IS NOT NULL""").fetchall()
    per_part = {}
    for p, d in delays:
        per_part.setdefault(p, []).append(d)
    got = {r.partition: (r.p50_seconds, r.p99_seconds) for r in ch.publish_lag_quantiles(spark, sf_dir).collect()}
    assert got.keys() == per_part.keys()
    for p, values in per_part.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.99), got[p]):
            lo = bisect.bisect_left(values, est - 1e-6)
            hi = bisect.bisect_right(values, est + 1e-6)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1
