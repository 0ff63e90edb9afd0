"""Streaming jobs that remember rows or figures from batch to batch.

Like the jobs in ``quarry.jobs.streams``, each reads its tables as streams until
the data present is consumed and returns the result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.streams import ticket_model
from quarry.operators.records import parse_ticket_records
from quarry.operators.sketches import distinct_per_period, hourly_sketches
from quarry.session import new_work_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table
from quarry.sources.topics import stream_table
from quarry.streaming import flows, learning, matching, spells
from quarry.streaming.sinks import read_appended, run_to_end, stop_after_batch

FLOWER_CLASSES = ["Iris-amoena", "Iris-borealis", "Iris-cerulea"]

#: The first delivery of every notice with its object, if that was uploaded within an hour of it.
NOTICE_OBJECT_JOIN_SQL = """
WITH n AS (
  SELECT message_id, try(decode(data)) AS object_name, publish_time AS notice_at FROM object_notifications
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time, delivery_id) = 1),
o AS (
  SELECT object_path, uploaded_at,
         CAST(len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS BIGINT) AS newline_count
  FROM bucket_objects)
SELECT message_id, object_name, notice_at, object_path IS NOT NULL AS found, uploaded_at, newline_count
FROM n LEFT JOIN o ON object_path = object_name AND uploaded_at BETWEEN notice_at - INTERVAL 1 HOUR AND notice_at + INTERVAL 1 HOUR
WHERE object_name IS NOT NULL
  AND (object_path IS NOT NULL
       OR (notice_at + INTERVAL 1 HOUR < (SELECT max(publish_time) FROM object_notifications)
           AND notice_at + INTERVAL 1 HOUR < (SELECT max(uploaded_at) FROM bucket_objects)))
"""


def notice_object_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match upload notices with stored objects in either order of arrival; each notice is reported once, found or missing."""
    base = new_work_path(spark, "notice-objects")
    notices, objects = (stream_table(spark, tables_dir, name) for name in ("object_notifications", "bucket_objects"))
    run_to_end(matching.match_notices(notices, objects, f"{base}/out", f"{base}/checkpoint"))
    return read_appended(spark, f"{base}/out/matches", matching.MATCH_SCHEMA)


def precinct_accuracy_stream(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The location model's accuracy per precinct and spell of activity, for spells closed by a day of quiet."""
    base, model = new_work_path(spark, "precinct-accuracy"), ticket_model(spark, tables_dir, model_path)
    run_to_end(spells.accuracy_spells(stream_table(spark, tables_dir, "topic_records"), model, f"{base}/out", f"{base}/checkpoint"))
    return read_appended(spark, f"{base}/out/closed", spells.SPELL_SCHEMA)


def stream_batch_figures(spark: SparkSession, tables_dir: str, interval: str = "30 seconds") -> DataFrame:
    """Rows, rejects and seconds of every micro-batch of the ticket stream, taken at an interval."""
    base, records = new_work_path(spark, "batch-figures"), stream_table(spark, tables_dir, "topic_records")
    stop_after_batch(flows.unpack_with_figures(records, f"{base}/out", f"{base}/checkpoint", {"processingTime": interval}))
    run_to_end(flows.unpack_with_figures(records, f"{base}/out", f"{base}/checkpoint"))  # what one batch could not hold
    return read_appended(spark, f"{base}/out/figures", flows.FIGURE_SCHEMA)


def flower_stream_learning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the class of each week's flower records with a model that has learned from the weeks before."""
    base = new_work_path(spark, "flower-learning")
    run_to_end(learning.learn_weekly(stream_table(spark, tables_dir, "topic_records"), FLOWER_CLASSES, f"{base}/out", f"{base}/checkpoint"))
    return read_appended(spark, f"{base}/out/predictions", learning.PREDICTION_SCHEMA)


def hourly_plate_sketches(spark: SparkSession, tables_dir: str, stored_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Store a sketch of the plates ticketed in each hour; records and estimated plates per hour, day and month.

    ``stored_path`` names the sketches of earlier loads to merge the records into.
    """
    tickets = parse_ticket_records(read_table(spark, tables_dir, "topic_records"))
    plate = F.when(F.col("plate_id") != F.lit(""), F.col("plate_id"))
    path = output_path or new_work_path(spark, "plate-sketches")
    write_table(hourly_sketches(tickets, F.col("event_time"), plate, spark.read.parquet(stored_path) if stored_path else None), path)
    return distinct_per_period(spark.read.parquet(path)).withColumnRenamed("distinct", "plates")
