"""Topic records: first deliveries and per-topic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(records: DataFrame, key: str = "message_id", order: str = "record_offset",
                     keep: tuple[str, ...] = ("topic", "record_value", "publish_time")) -> DataFrame:
    """One row per message: the delivery with the smallest ``order``, and the number of redeliveries.

    ``min_by`` is an ordinary aggregate, so each task reduces its own rows
    before the shuffle on ``key``; a message delivered many times costs one
    partial row per task, not one row per delivery.
    """
    picked = F.min_by(F.struct(F.col(order), *[F.col(c) for c in keep]), F.col(order))
    grouped = records.groupBy(key).agg(picked.alias("_first"), (F.count(F.lit(1)) - 1).alias("redeliveries"))
    return grouped.select(key, *[F.col(f"_first.{c}").alias(c) for c in (order, *keep)], "redeliveries")


def records_per_topic(records: DataFrame) -> DataFrame:
    """Number of records per topic, redeliveries included."""
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
