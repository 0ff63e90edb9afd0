"""How far apart two sets of numbers are distributed, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_path


def running_totals(rows: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """``rows`` with the running total of each of ``values`` (``<name>_so_far``), per ``group`` in ascending ``order``.

    ``order`` must not repeat within a group.  The rows are dealt to tasks by ranges
    of ``group`` and ``order``.  Each range is summed on its own, and the totals of
    earlier ranges, one row per range and group, are added.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "ranges")
    rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)  # written, so that the ranges keep their numbers
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(group, "_range").agg(*(F.sum(v).alias(v) for v in values)).select(
        group, "_range", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_before") for v in values))
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *(F.sum(v).over(within).alias(f"_{v}_within") for v in values)).join(before, [group, "_range"])
    return summed.select(*rows.columns, *((F.col(f"_{v}_before") + F.col(f"_{v}_within")).alias(f"{v}_so_far") for v in values))


def distribution_distances(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Per column the greatest difference between the shares of both sides' values at or below any number.

    Returns ``feature``, ``n_left``, ``n_right`` and ``distance`` (NULL if a side has no
    values).  NULL and NaN are left out, infinities count.  Equal values are counted
    before anything is sorted, so a value that very many rows share is one row.
    """
    def values(side: DataFrame, is_left: bool) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns))
        return side.select(F.inline(pairs)).select("*", F.lit(int(is_left)).alias("left"), F.lit(int(not is_left)).alias("right"))

    rows = values(left, True).unionByName(values(right, False))
    counts = rows.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("feature", "value").agg(
        F.sum("left").alias("left"), F.sum("right").alias("right"))
    shares = running_totals(counts, "feature", "value", ["left", "right"])
    totals = shares.groupBy("feature").agg(F.sum("left").alias("n_left"), F.sum("right").alias("n_right"))
    gap = F.abs(F.try_divide("left_so_far", "n_left") - F.try_divide("right_so_far", "n_right"))
    found = shares.join(F.broadcast(totals), "feature").groupBy("feature").agg(  # one row per column
        F.first("n_left").alias("n_left"), F.first("n_right").alias("n_right"), F.max(gap).alias("distance"))
    every = left.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    none = F.lit(0).cast("bigint")
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("n_left", none).alias("n_left"), F.coalesce("n_right", none).alias("n_right"), "distance")
