"""Gap-based sessions per key, safe for hot keys.

Time is cut into slices as long as the gap.  Rows of one key in one slice are
always less than a gap apart, so they share a session and are first reduced to
one row: their first time, last time and count.  That aggregate is partial
before its shuffle and spreads a hot key over its slices.  What is left per key
is at most one row per slice of the time covered, however many rows the key
has, and neighbouring slices are then joined into sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_slices(df: DataFrame, key: Column, ts: Column, gap_seconds: int) -> DataFrame:
    """Per ``key`` and ``slice`` of time with rows: ``first_us``, ``last_us`` and ``records``; also on a stream."""
    time = F.unix_micros(ts)
    rows = df.select(key.cast("string").alias("key"), time.alias("t"),
                     (time - F.pmod(time, F.lit(gap_seconds * 1_000_000))).alias("slice"))
    return rows.groupBy("key", "slice").agg(
        F.min("t").alias("first_us"), F.max("t").alias("last_us"), F.count(F.lit(1)).alias("records"))


def join_slices(slices: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions from the slices that ``active_slices`` gives for the same gap."""
    gap = F.lit(gap_seconds * 1_000_000)
    order = Window.partitionBy("key").orderBy("slice")
    before = F.lag("last_us").over(order)
    starts = slices.withColumn("starts", (before.isNull() | (F.col("first_us") - before > gap)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("key", "session").agg(
        F.timestamp_micros(F.min("first_us")).alias("session_start"),
        F.timestamp_micros(F.max("last_us") + gap).alias("session_end"),
        F.sum("records").alias("records")).drop("session")


def sessionize(df: DataFrame, key: Column, ts: Column, gap_seconds: int) -> DataFrame:
    """Sessions of rows per key: a row more than ``gap_seconds`` after its key's previous row starts a new one.

    Rows exactly ``gap_seconds`` apart share a session.  Output: ``key``,
    ``session_start`` (first time), ``session_end`` (last time plus the gap)
    and ``records``.
    """
    return join_slices(active_slices(df, key, ts, gap_seconds), gap_seconds)
