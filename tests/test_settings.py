import pytest
from pyspark.sql import functions as F

from tapwatch.operators.settings import InvalidSettings, resolved_limits, validate_settings
from tapwatch.plans import settings as plans
from tapwatch.schemas import SETTINGS_LINES
from tapwatch.sources.settings import scan_settings, settings_rejects
from tests.oracle import assert_same_rows, duck

EXAMPLE = [
    '{"limitType": 1, "value": 100.0, "period": 3}',
    '{"limitType": 2, "value": 1000.0, "period": 5}',
    '{"hostIp": "10.0.0.2", "limitType": 1, "value": 500.0}',
    '{"hostIp": "10.0.0.2", "limitType": 2, "period": 2}',
    '{"hostIp": "10.0.0.3", "limitType": 2, "value": 9999.0, "period": 9}',
    '{"hostIp": "10.0.0.3", "limitType": 2, "value": 50.0, "period": 1}',
]


def lines(spark, texts, file_name="limits.jsonl"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 SETTINGS_LINES)


def test_scan_types_and_rejects(spark):
    texts = ['{"limitType": 2, "value": 3000000, "period": 120}',   # integer value -> double
             '{"hostIp": 172, "limitType": 1, "value": 1.0, "period": 1}',
             '{"limitType": 2, "value": "2500000", "period": 60}',
             '[1, 2, 3]', 'not json at all', '   ', '',
             '{"hostIp": " 172.16.1.2", "limitType": 3, "value": 1, "note": "x"}',
             '{"hostIp": null, "limitType": 1, "period": null}',
             '{"limitType": 1.5}', '{"HostIp": "x", "limitType": 1}']
    df = lines(spark, texts)
    got = {r.line_no: tuple(r)[2:] for r in scan_settings(df).collect()}
    assert got == {1: (None, 2, 3000000.0, 120), 8: (" 172.16.1.2", 3, 1.0, None),
                   9: (None, 1, None, None), 11: (None, 1, None, None)}
    assert sorted(r.line_no for r in settings_rejects(df).collect()) == [2, 3, 4, 5, 10]


DEFAULT1 = '{"limitType": 1, "value": 1.0, "period": 1}'
DEFAULT2 = '{"limitType": 2, "value": 1.0, "period": 1}'


def test_validation_cases(spark):
    cases = {
        "ok": [DEFAULT1, DEFAULT2],
        "one": [DEFAULT1],
        "same_type": [DEFAULT1] * 2,
        "three": [DEFAULT1] + [DEFAULT2] * 2,
        "type3": [DEFAULT1, '{"limitType": 3, "value": 1.0, "period": 1}'],
        "null_type": [DEFAULT1, '{"value": 1.0, "period": 1}'],
        "null_value": [DEFAULT1, '{"limitType": 2, "period": 1}'],
        "unreadable": ['nothing here'],
    }
    frames = [lines(spark, texts, name) for name, texts in cases.items()]
    all_lines = frames[0]
    for f in frames[1:]:
        all_lines = all_lines.unionByName(f)
    got = {r.file_name: r.reason for r in validate_settings(scan_settings(all_lines), all_lines).collect()}
    assert got == {"ok": None, "one": "default_count", "same_type": "default_count",
                   "three": "default_count", "type3": "default_content",
                   "null_type": "default_content", "null_value": "default_content",
                   "unreadable": "default_count"}


def test_resolved_limits_example(spark):
    got = {(r.host_ip, r.limit_type): (r.limit_value, r.period_s, r.from_line)
           for r in resolved_limits(scan_settings(lines(spark, EXAMPLE))).collect()}
    assert got == {(None, 1): (100.0, 3, 1), (None, 2): (1000.0, 5, 2),
                   ("10.0.0.2", 1): (500.0, 3, 3), ("10.0.0.2", 2): (1000.0, 2, 4),
                   ("10.0.0.3", 2): (50.0, 1, 6)}


def test_load_job_fails_on_invalid_defaults(spark):
    bad = lines(spark, ['{"limitType": 1, "value": 1.0, "period": 1}'])
    with pytest.raises(InvalidSettings) as err:
        plans.load_limits(spark, bad)
    assert err.value.reason == "default_count"


@pytest.mark.parametrize("query,sql", [
    (plans.settings_scan, plans.SETTINGS_SCAN_SQL),
    (plans.settings_scan_rejects, plans.SETTINGS_SCAN_REJECTS_SQL),
    (plans.settings_validation, plans.SETTINGS_VALIDATION_SQL),
    (plans.settings_fill_defaults, plans.SETTINGS_FILL_DEFAULTS_SQL),
    (plans.settings_last_wins, plans.SETTINGS_LAST_WINS_SQL),
    (plans.settings_load_job, plans.SETTINGS_LOAD_JOB_SQL),
])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duck(small, sql))


def test_rows_partition_the_input(spark, small):
    lines_df = spark.read.parquet(f"{small}/limit_rules.parquet")
    blank = lines_df.where(F.col("line").rlike(r"^\s*$")).count()
    assert (plans.settings_scan(spark, small).count() + plans.settings_scan_rejects(spark, small).count()
            + blank == lines_df.count())


def test_single_file_verdict_agrees_with_validation(spark, small):
    from tapwatch.operators.settings import default_verdict
    lines_df = spark.read.parquet(f"{small}/limit_rules.parquet")
    settings_df = scan_settings(lines_df)
    expected = {r.file_name: r.reason for r in validate_settings(settings_df, lines_df).collect()}
    for file_name, reason in expected.items():
        own = settings_df.where(F.col("file_name") == file_name)
        assert default_verdict(own) == reason, file_name
