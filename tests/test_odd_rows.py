"""Key jobs on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tapwatch.plans import limits, raw, settings, traffic
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("query,sql", [
    (traffic.packet_rejects, traffic.PACKET_REJECTS_SQL),
    (traffic.bucket_totals, traffic.BUCKET_TOTALS_SQL),
    (traffic.statistics_archive_merge, traffic.STATISTICS_ARCHIVE_MERGE_SQL),
    (settings.settings_load_job, settings.SETTINGS_LOAD_JOB_SQL),
    (limits.limit_evaluations, limits.LIMIT_EVALUATIONS_SQL),
    (limits.breach_episodes, limits.BREACH_EPISODES_SQL),
    (raw.frame_drops, raw.FRAME_DROPS_SQL),
    (raw.line_rejects, raw.LINE_REJECTS_SQL),
])
def test_odd_tables_match_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck(odd, sql))
