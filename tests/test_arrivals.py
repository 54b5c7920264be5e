"""A monitor of packets that carry no time, over several starts; all traffic is made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tapwatch.operators import evaluations as ev
from tapwatch.operators.limits import attach_limits
from tapwatch.operators.traffic import statistics_from_buckets, stored_totals
from tapwatch.plans.settings import load_limits
from tapwatch.plans.streams import run_arrival_monitor
from tapwatch.schemas import BUCKETS
from tapwatch.session import new_run_folder
from tapwatch.sinks.tables import run_database
from tapwatch.streaming import arrivals
from tapwatch.streaming.jobs import StreamFolders

UNTIMED = "host_ip string, wire_len long"


def test_arrivals_are_stamped_once_and_none_is_late(spark):
    lines = [("limits.jsonl", 1, '{"limitType": 1, "value": 50, "period": 60}'), ("limits.jsonl", 2, '{"limitType": 2, "value": 900, "period": 60}')]
    settings = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    folders = StreamFolders(new_run_folder(spark, "test-arrivals"))
    table = f"{run_database(spark, 'test-arrivals')}.host_statistics"
    source, draw, sizes, counts, times = f"{folders.root}/source", random.Random(1), Counter(), Counter(), []
    for ended in (False, True, True):  # the third delivery comes right after all windows were closed
        rows = [(draw.choice(["h1", "h2", " h2"]), draw.randrange(1, 100)) for _ in range(40)]
        for host, size in rows:
            sizes[host] += size
            counts[host] += 1
        spark.createDataFrame([*rows, (None, 5), ("h1", None), ("h1", 0)], UNTIMED).write.mode("append").parquet(source)
        alerts = run_arrival_monitor(spark, spark.readStream.schema(UNTIMED).parquet(source), settings, folders, table, ended=ended)
        times.append({r["ts"] for r in arrivals.arrivals(spark, folders).select("ts").distinct().collect()})
    assert [len(t) for t in times] == [1, 2, 3] and times[0] < times[1] < times[2]

    buckets = spark.read.schema(BUCKETS).parquet(folders.buckets)
    stored = {r["host_ip"]: (r["traffic_consumed"], r["packets"]) for r in stored_totals(spark.table(table), buckets).collect()}
    assert stored == {host: (sizes[host], counts[host]) for host in sizes}
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(map(tuple, statistics_from_buckets(buckets).collect()))
    found = ev.rising_edges(ev.evaluate(ev.trailing_totals(attach_limits(buckets, load_limits(spark, settings)))))
    keys = ["host_ip", "limit_type", "bucket_end_ms"]
    assert {tuple(r) for r in alerts.select(*keys).collect()} == {tuple(r) for r in found.select(*keys).collect()} != set()
    reasons = arrivals.rejects(spark, folders).groupBy("reason").agg(F.count("*")).collect()
    assert dict(map(tuple, reasons)) == {"null_host": 3, "null_wire_len": 3, "bad_wire_len": 3}
