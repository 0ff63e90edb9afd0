"""Streaming jobs: each reads its tables as a stream, runs until the data present is consumed, and
returns the final result read back from its sink.

Every run gets fresh output and checkpoint folders under the work root.  The
library functions in ``quarry.streaming.flows`` take explicit folders, so a
deployment points them at a fixed checkpoint and restarts resume from it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.text import lf_count
from quarry.jobs import models
from quarry.operators.records import FLOWER_MEASURES
from quarry.operators.sessions import sessionize
from quarry.session import new_work_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table
from quarry.sources.topics import path_exists, stream_table
from quarry.streaming import flows
from quarry.streaming.sinks import (
    read_appended, read_latest_batch, read_latest_per_key, run_to_end, run_until, start_append, stop_after_batch,
)

FLOWER_SCHEMA = StructType([StructField("record_offset", LongType())]
                           + [StructField(m, DoubleType()) for m in FLOWER_MEASURES]
                           + [StructField("classn", StringType())])
PREDICTED_CLASS_SCHEMA = StructType([StructField("record_offset", LongType()), StructField("predicted_class", StringType())])
PREDICTED_LOCATION_SCHEMA = StructType([StructField("record_offset", LongType()),
                                        StructField("predicted_location", IntegerType())])
ACCURACY_SCHEMA = StructType([StructField("completed", LongType()), StructField("correct", LongType()),
                              StructField("accuracy", DoubleType())])
TOPIC_COUNT_SCHEMA = StructType([StructField("topic", StringType()), StructField("records", LongType())])

STREAM_TUMBLING_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS records
FROM topic_records WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_SLIDING_COUNTS_SQL = """
WITH starts AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS s FROM topic_records WHERE event_time IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 30 MINUTE, event_time) - INTERVAL 30 MINUTE FROM topic_records WHERE event_time IS NOT NULL)
SELECT s AS window_start, s + INTERVAL 1 HOUR AS window_end, count(*) AS records FROM starts GROUP BY s
"""

TOPIC_INGEST_STREAM_SQL = "SELECT record_offset, topic, record_key, record_value FROM topic_records"

STREAM_DRAIN_COUNTS_SQL = "SELECT topic, count(*) AS records FROM topic_records GROUP BY topic"

UPLOAD_LINE_COUNT_STREAM_SQL = """
SELECT object_path, CAST(len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS BIGINT)
       AS newline_count, uploaded_at
FROM bucket_objects
"""

UPLOAD_NOTIFICATION_STREAM_SQL = "SELECT object_path AS published_for, encode(object_path) AS data FROM bucket_objects"

NOTIFIED_LINE_COUNT_STREAM_SQL = """
WITH n AS (SELECT DISTINCT message_id, try(decode(data)) AS object_name FROM object_notifications),
o AS (SELECT object_path,
             CAST(len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS BIGINT) AS newline_count
      FROM bucket_objects)
SELECT n.message_id, n.object_name, o.object_path IS NOT NULL AS found, o.newline_count
FROM n LEFT JOIN o ON n.object_name = o.object_path
"""

_SESSIONS_SQL = """
WITH t AS (
  SELECT string_split(record_value ->> '$.spam', ',')[2] AS plate_id, event_time, publish_time
  FROM topic_records
  WHERE topic = 'ticket-records' AND json_valid(record_value) AND json_type(record_value, '$.spam') = 'VARCHAR'
    AND event_time IS NOT NULL),
p AS (SELECT * FROM t WHERE plate_id IS NOT NULL AND plate_id <> '' AND {counted}),
g AS (
  SELECT plate_id, event_time,
         CASE WHEN lag(event_time) OVER (PARTITION BY plate_id ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY plate_id ORDER BY event_time) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM p),
s AS (SELECT plate_id, event_time, sum(starts) OVER (PARTITION BY plate_id ORDER BY event_time
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM g)
SELECT plate_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records
FROM s GROUP BY plate_id, session
"""
STREAM_SESSION_COUNTS_SQL = _SESSIONS_SQL.format(counted="true")
CLOSED_PLATE_SESSIONS_SQL = _SESSIONS_SQL.format(
    counted="event_time > publish_time - INTERVAL 6 HOUR AND event_time <= publish_time") + """
HAVING max(event_time) + INTERVAL 30 MINUTE <= (SELECT max(event_time) FROM p) - INTERVAL 6 HOUR
"""

OBJECT_COUNT_TABLE_SQL = """
WITH lf AS (
  SELECT object_path, content, changed_at AS since, change_id FROM object_changes
  UNION ALL SELECT object_path, content, uploaded_at, NULL FROM bucket_objects),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_path ORDER BY change_id IS NULL, since DESC, change_id DESC) AS n FROM lf)
SELECT object_path, CAST(len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS BIGINT) AS newline_count,
       since AS content_since
FROM ranked WHERE n = 1 AND content IS NOT NULL
"""


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_records")


def topic_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic's records as they arrive; returns the landed table."""
    out, ck = _work(spark, "topic-ingest")
    run_to_end(flows.ingest_topic(_topic(spark, tables_dir), out, ck))
    return spark.read.parquet(out)


def topic_drain_deadline(spark: SparkSession, tables_dir: str, seconds: float = 10.0) -> DataFrame:
    """Land the topic until a deadline, then the rest in a second run; records per topic that each run landed.

    A batch under way at the deadline lands wholly or not at all, and nothing
    keeps running.  The topic was drained in time when ``landed_later`` is 0.
    """
    out, ck = _work(spark, "topic-deadline")
    records = _topic(spark, tables_dir)
    drained = run_until(flows.ingest_topic(records, out, ck), seconds)
    landed_schema = records.select("topic").schema
    landed = spark.read.schema(landed_schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], landed_schema)
    in_time = landed.groupBy("topic").agg(F.count("*").alias("landed_in_time"))
    write_table(in_time, f"{out}_in_time")
    if not drained:
        run_to_end(flows.ingest_topic(_topic(spark, tables_dir), out, ck))
    landed = spark.read.parquet(out).groupBy("topic").agg(F.count("*").alias("records"))
    in_time = F.coalesce("landed_in_time", F.lit(0).cast("bigint"))
    return landed.join(spark.read.parquet(f"{out}_in_time"), "topic", "left").select(
        "topic", "records", in_time.alias("landed_in_time"), (F.col("records") - in_time).alias("landed_later"))


def stream_drain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume everything present in the topic, stop by itself, and report records per topic."""
    out, ck = _work(spark, "topic-drain")
    run_to_end(flows.drain_counts(_topic(spark, tables_dir), out, ck))
    return read_latest_batch(spark, f"{out}/counts", TOPIC_COUNT_SCHEMA)


def stream_tumbling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records per UTC hour of event time, counted over the topic read as a stream."""
    out, ck = _work(spark, "tumbling-counts")
    run_to_end(flows.windowed_counts(_topic(spark, tables_dir), out, ck, "1 hour"))
    return read_latest_per_key(spark, f"{out}/windows", flows.WINDOW_SCHEMA, ["window_start"])


def stream_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records in one-hour event-time windows starting every 30 minutes."""
    out, ck = _work(spark, "sliding-counts")
    run_to_end(flows.windowed_counts(_topic(spark, tables_dir), out, ck, "1 hour", "30 minutes"))
    return read_latest_per_key(spark, f"{out}/windows", flows.WINDOW_SCHEMA, ["window_start"])


def stream_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of ticket records per plate by event time, closed after 30 quiet minutes."""
    out, ck = _work(spark, "plate-sessions")
    run_to_end(flows.plate_sessions(_topic(spark, tables_dir), out, ck))
    return flows.read_plate_sessions(spark, out)


def plate_sessions_bounded_lateness(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Sessions of ticket records per plate, each appended once when no record that counts can still reach it.

    A record counts if it was published less than ``hours`` after its event and not
    before it.  The others are written beside the sessions as ``late``.
    """
    out, ck = _work(spark, "closed-sessions")
    age = F.col("publish_time") - F.col("event_time")
    counts = (age >= F.expr("INTERVAL 0 HOUR")) & (age < F.expr(f"INTERVAL {hours} HOUR"))
    records = _topic(spark, tables_dir)
    late = start_append(flows.plate_times(records).where(~F.coalesce(counts, F.lit(False))), f"{out}/late", f"{ck}/late")
    try:
        run_to_end(flows.closed_plate_sessions(records.where(counts), f"{out}/sessions", f"{ck}/sessions", lateness=f"{hours} hours"))
        run_to_end(late)
    finally:
        late.stop()
    return read_appended(spark, f"{out}/sessions", flows.SESSION_SCHEMA)


def stream_watermarked_counts(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Hourly counts emitted once a watermark passes each window's end; late rows for closed windows dropped.

    Beside the output, ``report`` holds each closed window's records and how many of them came too late.
    """
    out, ck = _work(spark, "watermarked-counts")
    run_to_end(flows.watermarked_counts(_topic(spark, tables_dir), out, ck, delay=delay))
    counted = read_appended(spark, out, flows.WINDOW_SCHEMA)
    write_table(late_records(read_table(spark, tables_dir, "topic_records"), counted, delay), f"{out}_report")
    return counted


def late_records(records: DataFrame, counted: DataFrame, delay: str, size: str = "1 hour") -> DataFrame:
    """Per window that the watermark has closed: all ``arrived`` records and the ``late`` ones not in ``counted``."""
    arrived = records.where(F.col("event_time").isNotNull()).groupBy(F.window("event_time", size)).agg(
        F.count("*").alias("arrived"), F.max("event_time").alias("last"))
    latest = arrived.agg((F.max("last") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    closed = arrived.join(F.broadcast(latest), F.col("window.end") <= F.col("watermark"))  # one row
    return closed.select(F.col("window.start").alias("window_start"), "arrived").join(
        counted.select("window_start", "records"), "window_start", "left").select(
        "window_start", "arrived", (F.col("arrived") - F.coalesce("records", F.lit(0))).alias("late"))


def micro_batch_flower_parse(spark: SparkSession, tables_dir: str, interval: str = "50 seconds") -> DataFrame:
    """Parse flower records batch by batch on a fixed trigger, writing each batch by its id."""
    out, ck = _work(spark, "flower-batches")
    stop_after_batch(flows.parse_flowers_in_batches(_topic(spark, tables_dir), out, ck, {"processingTime": interval}))
    run_to_end(flows.parse_flowers_in_batches(_topic(spark, tables_dir), out, ck))  # what one batch could not hold
    return read_appended(spark, f"{out}/accepted", FLOWER_SCHEMA)


def flower_stream_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score flower records as they arrive with the saved flower model (trained first when no path is given)."""
    if model_path is None:
        model_path = new_work_path(spark, "flower-model")
        models.flower_model_training(spark, tables_dir, model_path)
    out, ck = _work(spark, "flower-scoring")
    run_to_end(flows.score_flowers(_topic(spark, tables_dir), PipelineModel.load(model_path), out, ck))
    return read_appended(spark, f"{out}/predictions", PREDICTED_CLASS_SCHEMA)


def ticket_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    """The saved location model, trained first when no path is given."""
    if model_path is None:
        model_path = new_work_path(spark, "ticket-model")
        models.ticket_location_training(spark, tables_dir, model_path)
    return PipelineModel.load(model_path)


def ticket_stream_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score ticket records as they arrive with the saved location model (trained first when no path is given)."""
    model = ticket_model(spark, tables_dir, model_path)
    out, ck = _work(spark, "ticket-scoring")
    run_to_end(flows.score_tickets(_topic(spark, tables_dir), model, out, ck))
    return read_appended(spark, f"{out}/predictions", PREDICTED_LOCATION_SCHEMA)


def stream_running_accuracy(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Running count of scored ticket records and the share predicting the record's own precinct."""
    model = ticket_model(spark, tables_dir, model_path)
    out, ck = _work(spark, "ticket-accuracy")
    run_to_end(flows.running_accuracy(_topic(spark, tables_dir), model, out, ck))
    return read_latest_batch(spark, f"{out}/figures", ACCURACY_SCHEMA)


def upload_line_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LF count of each object as it arrives, with its upload time."""
    out, ck = _work(spark, "upload-counts")
    run_to_end(flows.object_line_counts(stream_table(spark, tables_dir, "bucket_objects"), out, ck))
    return spark.read.parquet(out)


def upload_notification_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notification message per arriving object; returns the topic folder read back."""
    out, ck = _work(spark, "upload-notices")
    run_to_end(flows.upload_notifications(stream_table(spark, tables_dir, "bucket_objects"), out, ck))
    return spark.read.parquet(out)


def notified_line_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume upload notices once per message id and emit the LF count of the object each names.

    Each batch of notices first counts the objects stored since the last one, so
    every object's content is read once.
    """
    out, ck = _work(spark, "notified-counts")

    def up_to_date(session: SparkSession) -> DataFrame:
        objects = stream_table(spark, tables_dir, "bucket_objects").select(
            "object_path", "content", F.col("uploaded_at").alias("changed_at"), F.lit(0).cast("long").alias("change_id"))
        run_to_end(flows.maintain_object_counts(objects, f"{out}/objects", f"{ck}/objects"))
        return flows.read_object_counts(session, f"{out}/objects")

    notices = stream_table(spark, tables_dir, "object_notifications")
    run_to_end(flows.notified_line_counts(notices, up_to_date, out, f"{ck}/notices"))
    return read_appended(spark, f"{out}/counts", flows.NOTICE_SCHEMA)


def object_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The LF count of every stored object after all changes, kept by a stream over the changes.

    The starting state is counted once; after that only changed objects are read.
    """
    out, ck = _work(spark, "object-counts")
    start = read_table(spark, tables_dir, "bucket_objects").select(
        "object_path", lf_count(F.col("content")).alias("newline_count"), F.col("uploaded_at").alias("content_since"))
    write_table(start, f"{out}/start")
    run_to_end(flows.maintain_object_counts(stream_table(spark, tables_dir, "object_changes"), f"{out}/changes", ck))
    changed = flows.read_object_counts(spark, f"{out}/changes")
    unchanged = spark.read.parquet(f"{out}/start").join(changed, "object_path", "left_anti")
    return unchanged.unionByName(changed.where(F.col("newline_count").isNotNull()))


def ticket_plate_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of ticket records per plate over the whole topic, in batch, with hot plates split across tasks.

    The batch twin of ``stream_session_counts``, with the same rows.
    """
    timed = flows.plate_times(read_table(spark, tables_dir, "topic_records"))
    sessions = sessionize(timed, F.col("plate_id"), F.col("event_time"), gap_seconds)
    return sessions.withColumnRenamed("key", "plate_id")
