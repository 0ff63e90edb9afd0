"""Sinks: folders of text lines, message topics and side outputs.

A "topic folder" is a folder of Parquet files, one row per message, which a
topic reader (``quarry.sources.topics``) reads back as a batch or a stream.
Writers refuse to replace an existing folder unless asked, so a job never
silently overwrites another run's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_text_lines(df: DataFrame, column: str, path: str, overwrite: bool = False) -> None:
    """Write one column as UTF-8 text lines, each ended by LF, in sharded files."""
    df.select(F.col(column).cast("string")).write.mode(_mode(overwrite)).option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a DataFrame as a Parquet folder."""
    df.write.mode(_mode(overwrite)).parquet(path)


def write_messages(messages: DataFrame, topic_path: str, overwrite: bool = False) -> None:
    """Publish messages to a topic folder, one row per message."""
    write_table(messages, topic_path, overwrite)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` (and optional ``headers``) rows to a Kafka topic.

    Needs the Kafka connector on the classpath; it is not exercised by the tests.
    """
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def write_split(df: DataFrame, outcome: Column, path: str) -> None:
    """Write rows to ``<path>/outcome=<value>`` folders in one pass over ``df``.

    A job with a result and a side output (rejects, quarantine) parses its
    input once this way, instead of once per output.
    """
    df.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_split(spark: SparkSession, path: str, value: str, columns: list[str], like: DataFrame) -> DataFrame:
    """The rows written under one outcome, with ``columns``; empty (typed like ``like``) if none were."""
    from quarry.sources.topics import path_exists
    part = f"{path}/outcome={value}"
    if not path_exists(spark, part):
        return spark.createDataFrame([], like.select(*columns).schema)
    return spark.read.parquet(part).select(*columns)
