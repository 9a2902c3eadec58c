"""Range lookups: place a number in one of many non-overlapping [start, end] ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.network import ipv4_number

BUCKET_BITS = 16  # ranges and values meet on their /16 block of the IPv4 space
_NULL_SALTS = 1024


def range_lookup(df: DataFrame, value_col: str, ranges: DataFrame, payload,
                 start: str = "start_ip", end: str = "end_ip",
                 bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Left-join each row to the range holding ``value_col``; no match gives NULLs.

    A bare ``BETWEEN`` join would plan as a nested loop. Instead every range is
    listed under each 2^bucket_bits block it touches, and rows meet ranges by
    an equi-join on the block, then by the exact bounds. Because ranges do not
    overlap, the listing has at most (#ranges + #blocks) rows, which keeps the
    range side small enough for adaptive execution to broadcast it.

    Rows whose value is NULL get a negative block spread over many salts, so
    they match nothing and do not pile up in one shuffle partition.
    """
    payload = [payload] if isinstance(payload, str) else list(payload)
    listed = ranges.select(
        F.col(start).alias("_rl_start"), F.col(end).alias("_rl_end"),
        *[F.col(p) for p in payload],
        F.explode(F.sequence(F.shiftright(F.col(start), bucket_bits),
                             F.shiftright(F.col(end), bucket_bits))).alias("_rl_block"))
    salt = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(_NULL_SALTS))
    keyed = df.withColumn("_rl_block", F.coalesce(F.shiftright(F.col(value_col), bucket_bits), salt))
    cond = ((keyed["_rl_block"] == listed["_rl_block"])
            & (keyed[value_col] >= listed["_rl_start"])
            & (keyed[value_col] <= listed["_rl_end"]))
    joined = keyed.join(listed, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[listed[p] for p in payload])


def locate_ips(hits: DataFrame, ip_ranges: DataFrame, keep=()) -> DataFrame:
    """weblog_id, client_ip as stored, its IPv4 number and the country of its range.

    ``hits`` should hold one row per weblog_id (see ``distinct_hits``); columns
    named in ``keep`` are carried along.
    """
    numbered = hits.select("weblog_id", "client_ip", *keep, ipv4_number("client_ip").alias("ip_number"))
    located = range_lookup(numbered, "ip_number", ip_ranges, "country")
    return located.select("weblog_id", "client_ip", "ip_number", "country", *keep)
