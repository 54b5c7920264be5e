"""Raw Ethernet frames to IPv4 packet records.

A frame carries IPv4 when its EtherType (bytes 12-13) is 0x0800, or when it
is 0x8100 (one 802.1Q tag) and the inner EtherType at bytes 16-17 is 0x0800.
The IPv4 header then starts at offset 14 or 18 and must be present in full
(20 bytes); the destination address is its bytes 16-19.  Transport protocol,
IP options, checksums and the version field are not looked at.  Everything
is a built-in binary expression, so decoding stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwatch.functions.network import dotted_quad

# EtherType values (hex text) for IPv4 and an 802.1Q VLAN tag.
ETHERTYPE_IPV4 = "0800"
ETHERTYPE_VLAN = "8100"
ETHERNET_HEADER = 14
VLAN_TAG = 4
IPV4_HEADER = 20
IPV4_DESTINATION = 16


def _ethertype() -> Column:
    return F.hex(F.substring(F.col("frame"), 13, 2))


def _inner_ethertype() -> Column:
    return F.hex(F.substring(F.col("frame"), 17, 2))


def ip_offset() -> Column:
    """Offset of the IPv4 header, or null when the frame does not carry IPv4."""
    return (F.when(_ethertype() == ETHERTYPE_IPV4, F.lit(ETHERNET_HEADER))
            .when((_ethertype() == ETHERTYPE_VLAN) & (_inner_ethertype() == ETHERTYPE_IPV4),
                  F.lit(ETHERNET_HEADER + VLAN_TAG)))


def carries_ipv4() -> Column:
    offset = ip_offset()
    return (F.col("frame").isNotNull() & offset.isNotNull()
            & (F.length("frame") >= offset + IPV4_HEADER))


def destination() -> Column:
    """Destination address; the two header layouts are fixed positions."""
    plain = F.substring(F.col("frame"), ETHERNET_HEADER + IPV4_DESTINATION + 1, 4)
    tagged = F.substring(F.col("frame"), ETHERNET_HEADER + VLAN_TAG + IPV4_DESTINATION + 1, 4)
    return dotted_quad(F.when(_ethertype() == ETHERTYPE_IPV4, plain).otherwise(tagged))


def ipv4_packets(frames: DataFrame) -> DataFrame:
    """``ts, host_ip, wire_len`` for every frame that carries IPv4, repeats kept.

    ``wire_len`` is the original length on the wire, not the captured bytes.
    """
    return (frames.where(carries_ipv4())
            .select("ts", destination().alias("host_ip"), "wire_len"))


def drop_reason() -> Column:
    """Why a frame gives no packet record, or null when it gives one."""
    n = F.length("frame")
    offset = ip_offset()
    return (F.when(F.col("frame").isNull(), F.lit("null_frame"))
            .when(n < ETHERNET_HEADER, F.lit("truncated"))
            .when((_ethertype() == ETHERTYPE_VLAN) & (n < ETHERNET_HEADER + VLAN_TAG),
                  F.lit("truncated"))
            .when(offset.isNotNull() & (n < offset + IPV4_HEADER), F.lit("truncated"))
            .when(offset.isNull(), F.lit("not_ipv4")))


def frame_drops(frames: DataFrame) -> DataFrame:
    """Count of dropped frames per reason (one row per reason that occurs)."""
    return (frames.select(drop_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("frames")))
