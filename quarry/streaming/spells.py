"""Accuracy of a saved model per precinct, in spells of activity that close after a quiet time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.numbers import parse_whole
from quarry.streaming.flows import scored_tickets
from quarry.streaming.sinks import CarriedBatches

SPELL_SCHEMA = "precinct int, first_at timestamp, last_at timestamp, completed bigint, correct bigint, accuracy double"
_OPEN = "precinct int, first_us bigint, last_us bigint, completed bigint, correct bigint"


def join_spells(parts: DataFrame, gap_us: int) -> DataFrame:
    """Parts of activity joined where the next one starts at most ``gap_us`` after all before it have ended."""
    order = Window.partitionBy("precinct").orderBy("first_us", "last_us")
    ended = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("starts", F.coalesce(F.col("first_us") - ended > gap_us, F.lit(True)).cast("int"))
    numbered = starts.withColumn("spell", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("precinct", "spell").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.sum("completed").alias("completed"), F.sum("correct").alias("correct")).drop("spell")


def spell_rows(spells: DataFrame) -> DataFrame:
    """Spells with their times and accuracy."""
    return spells.select("precinct", F.timestamp_micros("first_us").alias("first_at"), F.timestamp_micros("last_us").alias("last_at"),
                         "completed", "correct", (F.col("correct") / F.col("completed")).alias("accuracy"))


def accuracy_spells(records: DataFrame, model: PipelineModel, output_path: str, checkpoint_path: str,
                    quiet: dt.timedelta = dt.timedelta(days=1), trigger=None) -> StreamingQuery:
    """Figures per precinct and spell: a record more than ``quiet`` after the precinct's last one starts a new spell.

    A spell closes once the topic has reached a time more than ``quiet`` after its
    last record.  Closed spells are appended to ``closed`` and leave the state; the
    newest batch of ``open`` holds the running figures of the others.  Records must
    come in order of ``publish_time``; one for a spell already closed starts a new one.
    """
    gap_us = quiet // dt.timedelta(microseconds=1)

    def step(batch: DataFrame, carried: dict[str, DataFrame]) -> Iterator[tuple[str, DataFrame]]:
        frontier = carried["frontier"].unionByName(batch.agg(F.unix_micros(F.max("publish_time")).alias("reached"))).agg(
            F.max("reached").alias("reached"))
        reached = frontier.first()["reached"]
        time = F.unix_micros("publish_time")
        scored = scored_tickets(batch, model, "publish_time").select(
            parse_whole(F.col("record_location"), "int").alias("precinct"), "predicted_location", time.alias("t"))
        # Records of one slice of time are always in one spell, so a busy precinct reaches the window as few rows.
        parts = scored.where(F.col("precinct").isNotNull()).groupBy("precinct", F.floor(F.col("t") / gap_us).alias("slice")).agg(
            F.min("t").alias("first_us"), F.max("t").alias("last_us"), F.count("*").alias("completed"),
            F.count_if(F.col("precinct") == F.col("predicted_location")).alias("correct")).drop("slice")
        spells = join_spells(carried["open"].unionByName(parts), gap_us).persist()
        closed = F.lit(False) if reached is None else F.col("last_us") + gap_us < reached
        try:
            yield "closed", spell_rows(spells.where(closed))
            yield "open", spells.where(~closed)
        finally:
            spells.unpersist()
        yield "frontier", frontier

    return CarriedBatches(output_path, step, {"open": _OPEN, "frontier": "reached bigint"}).start(records, checkpoint_path, "append", trigger)
