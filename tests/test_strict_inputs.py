"""Settings lines, line times and trailing periods at their limits; all rows are made up."""

from datetime import datetime

from tapwatch.plans.limits import evaluations_for, load_limits
from tapwatch.schemas import PACKET_LINES
from tapwatch.sources.lines import line_packets, line_rejects, timed_line_packets, untimed_lines
from tapwatch.sources.settings import scan_settings, settings_rejects

SETTINGS = "file_name string, line_no long, line string"


def test_a_settings_line_is_one_object_and_nothing_else(spark):
    good = ['{"limitType": 1}', '  {"limitType": 2, "value": 3.5} ']
    bad = ['{"limitType": 1}{"limitType": 2}', '{"limitType": 1} x', '{"limitType": 1},{"limitType": 2}', '{"limitType": 1}]', "[1]", "{"]
    blank = ["", " \t", " 　"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(good + bad + blank)], SETTINGS)
    assert {r["line_no"] for r in scan_settings(lines).collect()} == {0, 1}
    assert {r["line"] for r in settings_rejects(lines).collect()} == set(bad)


def test_repeated_keys_do_not_depend_on_the_session(spark):
    text = '{"limitType": 1, "x": 1, "x": 2, "value": 3, "value": 4}'
    lines = spark.createDataFrame([("f", 1, text)], SETTINGS)
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    try:
        for setting in ("false", "true"):
            spark.conf.set(key, setting)
            assert [(r["limit_type"], r["limit_value"]) for r in scan_settings(lines).collect()] == [(1, 4.0)]
    finally:
        spark.conf.set(key, before)


def test_a_line_time_beyond_timestamps_keeps_the_line(spark):
    now = datetime(2026, 5, 4)
    values = ["h,10", "h,11,1000", f"h,12,{2**63 - 1}", f"h,13,{2**63}", "h,14,"]
    lines = spark.createDataFrame([(now, v) for v in values], PACKET_LINES)
    assert {r["wire_len"]: r["ts"] is None for r in line_packets(lines).collect()} == {10: False, 11: False, 12: True}
    assert {r["wire_len"] for r in timed_line_packets(lines).collect()} == {10, 11}
    assert [(r["value"], r["reason"]) for r in untimed_lines(lines).collect()] == [(values[2], "null_ts")]
    assert {r["value"] for r in line_rejects(lines).collect()} == set(values[3:])


def test_a_huge_period_means_everything_so_far(spark):
    defaults = ['{"limitType": 1, "value": 1e9, "period": 5}', f'{{"limitType": 2, "value": 25, "period": {2**63 - 1}}}']
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(defaults)], SETTINGS)
    packets = spark.createDataFrame([(datetime(2026, 5, d), "h", 10) for d in (1, 2, 3)], "ts timestamp, host_ip string, wire_len long")
    found = evaluations_for(packets, load_limits(spark, lines, "f")).where("limit_type = 2").orderBy("bucket_end_ms").collect()
    assert [(r["window_bytes"], r["breached"]) for r in found] == [(10, False), (20, False), (30, True)]
