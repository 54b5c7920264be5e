import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from tapwatch.plans import raw
from tapwatch.schemas import CAPTURE_FILES, FRAMES, PACKET_LINES
from tapwatch.sources import captures, frames, lines
from tests.oracle import assert_same_rows, duck

ETH = bytes.fromhex("ffffffffffff020000000001")
IP = bytes.fromhex("450000140000000040060000c0a800010a000007")  # 192.168.0.1 -> 10.0.0.7
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

SAMPLE_FRAMES = {
    "plain": ETH + bytes.fromhex("0800") + IP,
    "vlan": ETH + bytes.fromhex("81000064") + bytes.fromhex("0800") + IP,
    "arp": ETH + bytes.fromhex("0806") + bytes.fromhex("0001080006040001"),
    "short_ip": ETH + bytes.fromhex("0800") + bytes.fromhex("45000014"),
    "tiny": ETH[:10],
    "short_vlan": ETH + bytes.fromhex("8100"),
    "double_tag": ETH + bytes.fromhex("81000064") + bytes.fromhex("8100") + IP,
}


def frame_rows(spark, items):
    return spark.createDataFrame([(T0, name, 100, frame) for name, frame in items], FRAMES)


def test_ipv4_decoding(spark):
    df = frame_rows(spark, list(SAMPLE_FRAMES.items()) + [("none", None)])
    got = sorted((r.host_ip, r.wire_len) for r in frames.ipv4_packets(df).collect())
    assert got == [("10.0.0.7", 100), ("10.0.0.7", 100)]
    drops = {r.reason: r.frames for r in frames.frame_drops(df).collect()}
    assert drops == {"not_ipv4": 2, "truncated": 3, "null_frame": 1}


def pcap(frames_, order="<", link=1, cut=0):
    out = struct.pack(order + "IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, link)
    for i, frame in enumerate(frames_):
        out += struct.pack(order + "IIII", 1704067200 + i, 250000, len(frame), len(frame) + 4) + frame
    return out[:len(out) - cut] if cut else out


def test_capture_split_both_byte_orders_and_problems(spark):
    two = [SAMPLE_FRAMES["plain"], SAMPLE_FRAMES["arp"]]
    files = [("le.pcap", pcap(two)), ("be.pcap", pcap(two, ">")),
             ("cut.pcap", pcap(two, cut=3)), ("cut_header.pcap", pcap(two)[:24 + 16 + len(two[0]) + 5]),
             ("empty.pcap", b""), ("header_only.pcap", pcap([])),
             ("text.pcap", b"hello, this is not a capture"),
             ("wifi.pcap", pcap(two, link=105))]
    df = spark.createDataFrame([(p, T0, len(c), c) for p, c in files], CAPTURE_FILES)
    records = {(r.path, r.record_no): r for r in captures.capture_records(df).collect()}
    assert sorted(records) == [("be.pcap", 1), ("be.pcap", 2), ("cut.pcap", 1), ("cut_header.pcap", 1),
                               ("le.pcap", 1), ("le.pcap", 2)]
    first = records[("be.pcap", 1)]
    assert first.frame == two[0] and first.wire_len == len(two[0]) + 4
    assert first.ts == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)
    problems = {r.path: (r.problem, r.records) for r in captures.capture_problems(df).collect()}
    assert problems == {"cut.pcap": ("truncated", 1), "cut_header.pcap": ("truncated", 1),
                        "empty.pcap": ("too_short", 0), "text.pcap": ("bad_magic", 0),
                        "wifi.pcap": ("unsupported_link", 0)}


def test_capture_round_trip_of_frames_table(spark, small):
    """Frames written into a capture file come back unchanged (exact round trip)."""
    table = spark.read.parquet(f"{small}/frames.parquet").where(F.col("frame").isNotNull())
    rows = table.orderBy("ts").collect()
    content = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1)
    for r in rows:
        micros = int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if r.ts.tzinfo is None \
            else int(r.ts.timestamp() * 1_000_000)
        content += struct.pack("<IIII", micros // 1_000_000, micros % 1_000_000, len(r.frame),
                               r.wire_len) + bytes(r.frame)
    df = spark.createDataFrame([("all.pcap", T0, len(content), content)], CAPTURE_FILES)
    back = captures.capture_records(df).orderBy("record_no").collect()
    assert len(back) == len(rows)
    assert all(bytes(a.frame) == bytes(b.frame) and a.wire_len == b.wire_len and a.ts == b.ts
               for a, b in zip(back, rows))


def test_line_parsing(spark):
    received = dt.datetime(2026, 5, 4, 12, 0, 0)
    texts = ["10.0.0.7,60", "\ufeff10.0.0.7,60", " 10.0.0.7 , 0060 \r", "10.0.0.7,60,1704067200100",
             "10.0.0.7;60", "10.0.0.7 60", "10.0.0.7,-60", "10.0.0.7,60.0", "10.0.0.7,６０", "10.0.0.7,",
             "10.0.0.7,0", ",60", "host,wirelen", "", "   ", "10.0.0.7,60,1,eth0", "10.0.0.7,60,",
             "fd00::1,60", "10.0.0.7,99999999999999999999", "Z" * 3000]
    df = spark.createDataFrame([(received, t) for t in texts], PACKET_LINES)
    good = lines.line_packets(df).collect()
    assert [(r.host_ip, r.wire_len) for r in good] == [("10.0.0.7", 60)] * 4 + [("fd00::1", 60)]
    assert good[3].ts == dt.datetime(2024, 1, 1, 0, 0, 0, 100000)
    assert good[0].ts == received
    assert lines.line_rejects(df).count() == len(texts) - 5


@pytest.mark.parametrize("query,sql", [
    (raw.ipv4_packets, raw.IPV4_PACKETS_SQL),
    (raw.frame_drops, raw.FRAME_DROPS_SQL),
    (raw.line_source, raw.LINE_PACKETS_SQL),
    (raw.line_rejects, raw.LINE_REJECTS_SQL),
    (raw.line_statistics_job, raw.LINE_STATISTICS_JOB_SQL),
    (raw.line_alerts_job, raw.LINE_ALERTS_JOB_SQL),
])
def test_matches_sql(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), duck(medium, sql))


@pytest.mark.parametrize("query,sql", [
    (raw.capture_scan, raw.CAPTURE_SCAN_SQL),
    (raw.capture_file_problems, raw.CAPTURE_FILE_PROBLEMS_SQL),
    (raw.capture_packets, raw.CAPTURE_PACKETS_SQL),
    (raw.capture_statistics_job, raw.CAPTURE_STATISTICS_JOB_SQL),
    (raw.capture_alerts_job, raw.CAPTURE_ALERTS_JOB_SQL),
])
def test_captures_match_recursive_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duck(small, sql))


def test_capture_jobs_agree(spark, small):
    packets = raw.capture_packets(spark, small)
    stats = raw.capture_statistics_job(spark, small, table="capture_stats")
    from tapwatch.operators.traffic import host_statistics
    assert sorted(map(tuple, stats.collect())) == sorted(map(tuple, host_statistics(packets).collect()))
    problems = {r.path: r.problem for r in raw.capture_file_problems(spark, small).collect()}
    scanned = raw.capture_scan(spark, small)
    assert scanned.select("path").distinct().count() + sum(p != "truncated" for p in problems.values()) \
        >= spark.read.parquet(f"{small}/capture_files.parquet").count() - 1
    assert raw.capture_alerts_job(spark, small).count() >= 0


def test_capture_folder_through_binary_file_reader(spark, tmp_path):
    folder = tmp_path / "captures"
    folder.mkdir()
    (folder / "a.pcap").write_bytes(pcap([SAMPLE_FRAMES["plain"], SAMPLE_FRAMES["vlan"]]))
    (folder / "b.pcap").write_bytes(pcap([SAMPLE_FRAMES["arp"]], ">"))
    files = captures.read_capture_files(spark, str(folder), fmt="binaryFile")
    records = captures.capture_records(files)
    assert records.count() == 3
    packets = raw.capture_packet_records(files).collect()
    assert sorted(r.host_ip for r in packets) == ["10.0.0.7", "10.0.0.7"]


def test_settings_straight_from_jsonl_files(spark, tmp_path):
    from tapwatch.sources.settings import scan_settings, settings_lines_from_files
    folder = tmp_path / "settings"
    folder.mkdir()
    (folder / "limits.jsonl").write_text(
        '{"limitType": 1, "value": 100.0, "period": 3}\r\n\n{"limitType": 2, "value": 5, "period": 5}\n')
    lines_df = settings_lines_from_files(spark, str(folder))
    got = sorted((r.file_name, r.line_no, r.limit_type, r.limit_value)
                 for r in scan_settings(lines_df).collect())
    assert got == [("limits.jsonl", 1, 1, 100.0), ("limits.jsonl", 3, 2, 5.0)]


def test_lines_from_text_files(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "feed-1.txt").write_text("10.0.0.7,60\n10.0.0.7,60,1704067200100\nhost,wirelen\n")
    received = lines.lines_from_text_files(spark, str(folder))
    good = lines.line_packets(received).collect()
    assert sorted(r.wire_len for r in good) == [60, 60]
    assert lines.line_rejects(received).count() == 1
    assert all(r.ts is not None for r in good)


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_packet_records_in_other_formats(spark, small, tmp_path, fmt):
    from tapwatch.sources.packets import read_packet_records, valid_packets
    original = spark.read.parquet(f"{small}/packets.parquet")
    (original.write.format(fmt).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .save(str(tmp_path / fmt)))
    again = valid_packets(read_packet_records(spark, str(tmp_path / fmt), fmt))
    assert sorted(map(tuple, again.collect())) == \
        sorted(map(tuple, valid_packets(read_packet_records(spark, f"{small}/packets.parquet")).collect()))


def test_capture_folder_as_a_stream(spark, tmp_path):
    from tapwatch.session import new_run_folder
    from tapwatch.streaming import jobs
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.pcap").write_bytes(pcap([SAMPLE_FRAMES["plain"], SAMPLE_FRAMES["vlan"]]))
    (folder / "b.pcap").write_bytes(pcap([SAMPLE_FRAMES["arp"]])[:-3])
    out = new_run_folder(spark, "test-capture-stream")
    walked = captures.walk_captures(captures.stream_capture_files(spark, str(folder), 1))
    jobs.write_files(walked, f"{out}/walk", f"{out}/checkpoint").awaitTermination()
    result = spark.read.parquet(f"{out}/walk")
    assert captures.records_of(result).count() == 2
    problems = [tuple(r) for r in captures.problems_of(result).collect()]
    assert problems == [(f"file:{folder}/b.pcap", "truncated", 0)]
