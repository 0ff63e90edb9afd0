"""Classification metrics as DataFrame aggregates.

These work on class names or numbers alike, return one-row DataFrames and
never collect predictions: per-class counts are aggregated before any join,
so the join sizes are bounded by the number of classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows scored and the share predicted correctly (NULL when there are no rows)."""
    hit = F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))


def weighted_f1(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class F1 weighted by the true class sizes, with the number of rows.

    Precision of a class never predicted is 0; F1 is 0 when precision and
    recall are both 0.  Classes that are only predicted carry no weight.
    """
    per_true = df.groupBy(F.col(label).alias("c")).agg(
        F.count(F.lit(1)).alias("n_true"),
        F.count_if(F.col(label) == F.col(prediction)).alias("tp"))
    per_pred = df.groupBy(F.col(prediction).alias("c")).agg(F.count(F.lit(1)).alias("n_pred"))
    joined = per_true.join(per_pred, "c", "left")
    precision = F.when(F.coalesce(F.col("n_pred"), F.lit(0)) > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.col("tp") / F.col("n_true")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    scored = joined.select("n_true", f1.alias("f1"))
    return scored.agg(F.coalesce(F.sum("n_true"), F.lit(0)).cast("bigint").alias("rows"),
                      (F.sum(F.col("n_true") * F.col("f1")) / F.sum("n_true")).alias("weighted_f1"))


def match_rate(df: DataFrame, matched: Column) -> DataFrame:
    """Rows, matching rows and their share (NULL when there are no rows)."""
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(matched).alias("matches"))
    return out.withColumn("match_rate", F.try_divide(F.col("matches").cast("double"), F.col("rows")))
