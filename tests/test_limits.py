import pytest
from hypothesis import HealthCheck, given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from tapwatch.operators import evaluations as ev
from tapwatch.operators.alerts import alert_messages
from tapwatch.operators.settings import resolved_limits
from tapwatch.plans import limits as plans
from tapwatch.sources.settings import scan_settings
from tests.oracle import assert_same_rows, duck
from tests.test_settings import EXAMPLE, lines
from tests.test_traffic import BASE_MS, SAMPLE, packets


@pytest.fixture(scope="module")
def example_evaluations(spark):
    limits = resolved_limits(scan_settings(lines(spark, EXAMPLE)))
    return plans.evaluations_for(packets(spark, SAMPLE), limits).cache()


def status(row):
    if row.changed:
        return "alert" if row.breached else "recovered"
    return "breached" if row.breached else "normal"


def test_evaluations_by_hand(example_evaluations):
    got = {(r.host_ip, (r.bucket_end_ms - BASE_MS) // 1000, r.limit_type): (r.fact_value, status(r))
           for r in example_evaluations.collect()}
    expected = {
        ("10.0.0.1", 1): ((100, "normal"), (201, "normal")),      # 201 div 2 is not above 100
        ("10.0.0.1", 2): ((200, "alert"), (601, "normal")),
        ("10.0.0.1", 4): ((250, "breached"), (1000, "normal")),   # equal is not a breach
        ("10.0.0.1", 6): ((229, "breached"), (1060, "alert")),    # bucket one period old counts
        ("10.0.0.1", 10): ((60, "recovered"), (120, "recovered")),
        ("10.0.0.1", 11): ((780, "alert"), (1620, "alert")),
        ("10.0.0.1", 61): ((1500, "breached"), (1500, "breached")),  # silence keeps the flag
        ("10.0.0.2", 1): ((600, "alert"), (600, "normal")),
        ("10.0.0.2", 4): ((550, "breached"), (500, "normal")),
        ("10.0.0.3", 3): ((60, "normal"), (60, "alert")),
    }
    for (host, second), (rule1, rule2) in expected.items():
        assert got[(host, second, 1)] == rule1, (host, second)
        assert got[(host, second, 2)] == rule2, (host, second)
    assert len(got) == 2 * len(expected)


def test_message_text(spark, example_evaluations):
    rows = {(r.host_ip, r.limit_type, r.bucket_end_ms): r
            for r in alert_messages(example_evaluations).collect()}
    assert len(rows) == 6
    first = rows[("10.0.0.1", 1, BASE_MS + 2000)]
    assert first.body == ("ThresholdExceeded for 10.0.0.1 1704067202000 ms FactValue=200, "
                          "ThresholdValue=100.0, Period = 3")
    assert first.message == first.alert_id + " " + first.body
    assert len({r.alert_id for r in rows.values()}) == 6
    assert all(len(r.alert_id) == 36 and r.alert_id.count("-") == 4 for r in rows.values())
    with_norm = alert_messages(example_evaluations, include_recoveries=True)
    assert with_norm.where(F.col("body").contains("Norm")).count() == 2


def test_episodes(example_evaluations):
    got = {(r.host_ip, r.limit_type, (r.start_bucket_end_ms - BASE_MS) // 1000):
           (None if r.end_bucket_end_ms is None else (r.end_bucket_end_ms - BASE_MS) // 1000,
            r.evaluations, r.peak_fact_value)
           for r in ev.breach_episodes(example_evaluations).collect()}
    assert got == {("10.0.0.1", 1, 2): (10, 3, 250), ("10.0.0.1", 1, 11): (None, 2, 1500),
                   ("10.0.0.1", 2, 6): (10, 1, 1060), ("10.0.0.1", 2, 11): (None, 2, 1620),
                   ("10.0.0.2", 1, 1): (None, 2, 600), ("10.0.0.3", 2, 3): (None, 1, 60)}


def test_zero_and_negative_period_keep_current_bucket(spark):
    texts = ['{"limitType": 1, "value": 1.0, "period": 0}',
             '{"limitType": 2, "value": 1.0, "period": -5}']
    limits = resolved_limits(scan_settings(lines(spark, texts)))
    rows = plans.evaluations_for(packets(spark, [("h", 0, 10), ("h", 1000, 20)]), limits).collect()
    assert sorted((r.limit_type, r.window_bytes) for r in rows) == [(1, 10), (1, 20), (2, 10), (2, 20)]


@pytest.mark.parametrize("query,sql", [
    (plans.limit_lookup, plans.LIMIT_LOOKUP_SQL),
    (plans.host_effective_limits, plans.HOST_EFFECTIVE_LIMITS_SQL),
    (plans.trailing_totals, plans.TRAILING_TOTALS_SQL),
    (plans.limit_evaluations, plans.LIMIT_EVALUATIONS_SQL),
    (plans.threshold_breaches, plans.THRESHOLD_BREACHES_SQL),
    (plans.volume_breaches, plans.VOLUME_BREACHES_SQL),
    (plans.limit_alerts, plans.LIMIT_ALERTS_SQL),
    (plans.limit_recoveries, plans.LIMIT_RECOVERIES_SQL),
    (plans.breach_episodes, plans.BREACH_EPISODES_SQL),
])
def test_matches_sql(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), duck(medium, sql))


@pytest.mark.parametrize("query,sql", [
    (plans.alert_messages, plans.ALERT_MESSAGES_SQL),
    (plans.recovery_messages, plans.RECOVERY_MESSAGES_SQL),
    (plans.limit_alerts_job, plans.LIMIT_ALERTS_JOB_SQL),
    (plans.alert_log_lines, plans.ALERT_LOG_LINES_SQL),
])
def test_messages_match_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duck(small, sql))


def test_job_sinks_agree(spark, small):
    job = plans.limit_alerts_job(spark, small)
    log = plans.alert_log_lines(spark, small)
    records = plans.kafka_alert_records(spark, small)
    messages = [r.alert_id + " " + r.body for r in job.collect()]
    assert sorted(messages) == sorted(r.value for r in log.collect())
    assert sorted(messages) == sorted(r.value for r in records.collect())
    assert {r.topic for r in records.collect()} == {"alerts"}
    assert records.where(F.col("key").isNotNull()).count() == 0


def _brute_force(rows, periods, values):
    """Evaluations by direct summation over each bucket's trailing period."""
    buckets = {}
    for host, ms, n in rows:
        key = (host, (ms // 1000 + 1) * 1000)
        b, p = buckets.get(key, (0, 0))
        buckets[key] = (b + n, p + 1)
    out = {}
    for limit_type in (1, 2):
        span = max(periods[limit_type], 0) * 1000
        for host in {h for h, _ in buckets}:
            status = False
            for t in sorted(t for h, t in buckets if h == host):
                wb = sum(b for (h, u), (b, _) in buckets.items() if h == host and t - span <= u <= t)
                wp = sum(p for (h, u), (_, p) in buckets.items() if h == host and t - span <= u <= t)
                fact = wb // wp if limit_type == 1 else wb
                breached = fact > values[limit_type]
                out[(host, limit_type, t)] = (wb, wp, fact, breached, breached != status)
                status = breached
    return out


@pytest.mark.parametrize("chunk_s", [1, 2, 3, 7, 3600])
def test_chunked_series_match_unchunked(spark, chunk_s):
    limits_df = resolved_limits(scan_settings(lines(spark, EXAMPLE)))
    buckets = plans.limited_buckets(packets(spark, SAMPLE), limits_df)
    got = ev.evaluate(ev.trailing_totals(buckets, chunk_s=chunk_s))
    unchunked = ev.evaluate(ev.trailing_totals(buckets))
    cols = ev.EVALUATION_COLUMNS
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, unchunked.select(*cols).collect()))
    assert sorted(map(tuple, ev.breach_episodes(got, chunk_s=chunk_s).collect())) == \
        sorted(map(tuple, ev.breach_episodes(unchunked.select(*cols)).collect()))


@hsettings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20_000), st.integers(1, 1500)),
                min_size=1, max_size=25),
       st.integers(-2, 6), st.integers(-2, 6), st.integers(0, 3))
def test_random_series_against_brute_force(spark, rows, period1, period2, chunk_s):
    texts = [f'{{"limitType": 1, "value": 700.0, "period": {period1}}}',
             f'{{"limitType": 2, "value": 3000.0, "period": {period2}}}']
    limits_df = resolved_limits(scan_settings(lines(spark, texts)))
    buckets = plans.limited_buckets(packets(spark, rows), limits_df)
    got = ev.evaluate(ev.trailing_totals(buckets, chunk_s=chunk_s or 3600)).collect()
    expected = _brute_force(rows, {1: period1, 2: period2}, {1: 700.0, 2: 3000.0})
    assert {(r.host_ip, r.limit_type, r.bucket_end_ms - BASE_MS):
            (r.window_bytes, r.window_packets, r.fact_value, r.breached, r.changed) for r in got} == \
        {(h, k, t): v for (h, k, t), v in expected.items()}


def test_limit_join_without_broadcast_gives_same_rows(spark):
    """Above the broadcast bound the host limits are joined with a shuffle instead."""
    from tapwatch.operators.limits import attach_limits
    from tapwatch.operators.traffic import bucket_totals
    limits_df = resolved_limits(scan_settings(lines(spark, EXAMPLE)))
    buckets = bucket_totals(packets(spark, SAMPLE))
    broadcast = attach_limits(buckets, limits_df)
    shuffled = attach_limits(buckets, limits_df, max_broadcast_rows=0)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))


def test_history_reads_any_host_and_sets_other_records_aside(spark):
    """Made-up records: a host with message text in it, an exponent, a repeat and three unreadable values."""
    from tapwatch.operators.alerts import alert_history, unreadable_records

    key = "01234567-89ab-cdef-0123-456789abcdef"
    good = f"{key} LimitNorm for  a for 5 ms FactValue=x 7000 ms FactValue=12, ThresholdValue=1.2E7, Period = -3"
    bad = [good + " ", good.replace("12,", "99999999999999999999,"), "hello", None]
    records = spark.createDataFrame([(x,) for x in [good, good, *bad]], "value string")
    assert [tuple(r) for r in alert_history(records).collect()] == [
        (key, " a for 5 ms FactValue=x", 2, 7000, False, 12, 1.2e7, -3)]
    assert {r["value"] for r in unreadable_records(records).collect()} == set(bad)


def test_backtest_judges_each_usable_file_on_its_own(spark, small):
    from tapwatch.plans.settings import settings_validation

    got = plans.settings_backtest_job(spark, small).collect()
    usable = {r["file_name"] for r in settings_validation(spark, small).where("valid").collect()}
    assert {r["file_name"] for r in got} <= usable
    for file_name in ("limits.jsonl", min(usable)):
        evaluations = plans.evaluations_for(plans.read_valid_packets(spark, small), plans.limits_from_tables(spark, small, file_name))
        expected = {}
        for r in evaluations.where("breached").collect():
            alerts, breached = expected.get((r["host_ip"], r["limit_type"]), (0, 0))
            expected[r["host_ip"], r["limit_type"]] = alerts + r["changed"], breached + 1
        assert {(r["host_ip"], r["limit_type"]): (r["alerts"], r["breached_evaluations"])
                for r in got if r["file_name"] == file_name} == expected
