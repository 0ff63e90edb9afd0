"""Distinct counts of long periods from small summaries of each hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: at most 16 KB an hour, with a standard error of 0.8 %.
SKETCH_BITS = 14


def hourly_sketches(rows: DataFrame, time: Column, value: Column, stored: DataFrame | None = None) -> DataFrame:
    """``hour``, its number of ``records``, and a ``sketch`` of its distinct values.

    Rows without a time or a value are left out.  ``stored`` is an earlier result
    that the rows are merged into: records add up, repeated values change nothing.
    """
    known = rows.select(F.date_trunc("hour", time).alias("hour"), value.alias("value")).where(
        F.col("hour").isNotNull() & F.col("value").isNotNull())
    fresh = known.groupBy("hour").agg(F.count("*").alias("records"), F.hll_sketch_agg("value", F.lit(SKETCH_BITS)).alias("sketch"))
    if stored is None:
        return fresh
    return stored.unionByName(fresh).groupBy("hour").agg(F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch"))


def distinct_per_period(sketches: DataFrame, periods: tuple[str, ...] = ("hour", "day", "month")) -> DataFrame:
    """``period``, ``period_start``, ``records`` and the estimated ``distinct`` values, from hourly sketches alone."""
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in periods))
    return sketches.select("records", "sketch", F.inline(starts)).groupBy("period", "period_start").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct"))


def distinct_between(sketches: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row with the ``records`` and estimated ``distinct`` values of the hours from ``start`` to before ``end``."""
    span = sketches.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    return span.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
                    F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("distinct"))
