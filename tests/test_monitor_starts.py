"""A monitor that is stopped and started again with other settings; all traffic and settings are made up."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tapwatch.operators.settings import InvalidSettings
from tapwatch.plans.streams import run_monitor
from tapwatch.session import new_run_folder
from tapwatch.sinks.tables import run_database
from tapwatch.streaming.jobs import StreamFolders, read_alerts

MIDNIGHT = datetime(2026, 5, 4, tzinfo=timezone.utc)
MIDNIGHT_MS = int(MIDNIGHT.timestamp() * 1000)
PACKETS = "ts timestamp, host_ip string, wire_len long"
SETTINGS = "file_name string, line_no long, line string"
# Mean size and volume limits with their periods in seconds; "c" reaches much further back than "a".
FILES = {"a": ((60, 5), (150, 20)), "bad": None, "b": ((55, 30), (200, 0)), "c": ((52, 7200), (900, 3600))}


@pytest.fixture(scope="module")
def settings(spark):
    rows = []
    for name, limits in FILES.items():
        for kind, (value, period) in enumerate(limits or ((1, 1),), 1):
            rows.append((name, kind, f'{{"limitType": {kind}, "value": {value}, "period": {period}}}'))
    return spark.createDataFrame(rows, SETTINGS)


def _expected(deliveries):
    """Alerts by plain loops: each start evaluates the buckets it closes, with its own limits, over all earlier ones."""
    buckets, alerts, breached, closed, newest = defaultdict(dict), set(), defaultdict(bool), 0, 0
    for name, packets in deliveries:
        for second, host, size in packets:
            end = (second + 1) * 1000
            total = buckets[host].get(end, (0, 0))
            buckets[host][end] = total[0] + size, total[1] + 1
            newest = max(newest, second * 1000)
        watermark = newest - 4 * 3600 * 1000
        for host, own in buckets.items():
            for end in sorted(e for e in own if closed < e <= watermark):
                for kind, (limit, period) in enumerate(FILES[name], 1):
                    inside = [own[e] for e in own if end - 1000 * period <= e <= end]
                    fact = sum(b for b, _ in inside)
                    over = (fact // sum(n for _, n in inside) if kind == 1 else fact) > limit
                    if over and not breached[host, kind]:
                        alerts.add((host, kind, end + MIDNIGHT_MS))
                    breached[host, kind] = over
        closed = max(closed, watermark)
    return alerts


def test_each_start_has_its_own_limits_in_force(spark, settings):
    draw = random.Random(5)
    folders = StreamFolders(new_run_folder(spark, "test-starts"))
    table = f"{run_database(spark, 'test-starts')}.host_statistics"
    source, deliveries = f"{folders.root}/source", []

    def start(name):
        run_monitor(spark, spark.readStream.schema(PACKETS).parquet(source), settings, folders, table, file_name=name)
        return {tuple(r) for r in read_alerts(spark, folders).select("host_ip", "limit_type", "bucket_end_ms").collect()}

    for number, name in enumerate(("a", "b", "c", "a", "c")):
        begin = number * 7000
        seconds = [begin + 60 * draw.randrange(115) + draw.randrange(9) for _ in range(250)] + [begin + 6999]
        packets = [(s, draw.choice(["h1", "h1", "h2", "h3"]), draw.choice([20, 50, 60, 100])) for s in sorted(seconds)]
        deliveries.append((name, packets))
        rows = [(MIDNIGHT + timedelta(seconds=s), host, size) for s, host, size in packets]
        spark.createDataFrame(rows, PACKETS).write.mode("append").parquet(source)
        if number == 2:
            before = {tuple(r) for r in read_alerts(spark, folders).collect()}
            with pytest.raises(InvalidSettings, match="default_count"):
                start("bad")
            assert {tuple(r) for r in read_alerts(spark, folders).collect()} == before
        found = start(name)
        assert found == _expected(deliveries)
    assert len(found) > 20
