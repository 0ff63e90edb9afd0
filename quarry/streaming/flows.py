"""Stream definitions: each function takes a streaming DataFrame and starts a checkpointed query.

The transformations are the batch operators of ``quarry.operators`` applied
to a stream, so a stream and a batch job over the same rows give the same
rows.  Every query writes to an idempotent sink (see
``quarry.streaming.sinks``) and keeps its progress in ``checkpoint_path``,
so stopping and restarting neither loses nor repeats output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.numbers import parse_double, parse_whole
from quarry.functions.text import lf_count, utf8_or_null
from quarry.operators import records as rec
from quarry.operators.sessions import active_slices, join_slices
from quarry.operators.topics import records_per_topic
from quarry.streaming.sinks import AVAILABLE_NOW, BatchFolders, read_appended, read_latest_per_key, start_append

WINDOW_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                            StructField("records", LongType())])
SESSION_SCHEMA = StructType([StructField("plate_id", StringType()), StructField("session_start", TimestampType()),
                             StructField("session_end", TimestampType()), StructField("records", LongType())])
SLICE_SCHEMA = StructType([StructField("key", StringType()), *(
    StructField(name, LongType()) for name in ("slice", "first_us", "last_us", "records"))])
FIGURE_SCHEMA = StructType([*(StructField(n, LongType()) for n in ("batch_id", "first_offset", "last_offset", "records", "rejected")),
                            StructField("seconds", DoubleType())])
COUNT_SCHEMA = StructType([StructField("object_path", StringType()), StructField("newline_count", LongType()),
                           StructField("content_since", TimestampType()), StructField("change_id", LongType())])


# ----------------------------------------------------------------------------- landing and counting

def ingest_topic(records: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Land topic records as (record_offset, topic, record_key, record_value) rows."""
    landed = records.select("record_offset", "topic", "record_key", "record_value")
    return start_append(landed, output_path, checkpoint_path, trigger)


def drain_counts(records: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Records per topic over everything consumed so far (complete mode, one folder per batch)."""
    return BatchFolders(output_path, {"counts": lambda b: b}).start(
        records_per_topic(records), checkpoint_path, "complete", trigger)


def _window_rows(grouped: DataFrame) -> DataFrame:
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          F.col("count").alias("records"))


def windowed_counts(records: DataFrame, output_path: str, checkpoint_path: str, size: str = "1 hour",
                    slide: str | None = None, trigger=None) -> StreamingQuery:
    """Records per event-time window, in update mode; no row is ever dropped for lateness.

    Without a watermark the state keeps one counter per window, which grows
    with the time span covered, not with the number of records.
    """
    timed = records.where(F.col("event_time").isNotNull())
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    grouped = timed.groupBy(window).count()
    return BatchFolders(output_path, {"windows": _window_rows}).start(grouped, checkpoint_path, "update", trigger)


def watermarked_counts(records: DataFrame, output_path: str, checkpoint_path: str, size: str = "1 hour",
                       delay: str = "10 minutes", trigger=None) -> StreamingQuery:
    """Windows emitted once the watermark passes their end; rows for closed windows are dropped."""
    timed = records.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    grouped = timed.groupBy(F.window("event_time", size)).count()
    return start_append(_window_rows(grouped), output_path, checkpoint_path, trigger)


def plate_times(records: DataFrame) -> DataFrame:
    """Ticket records with a plate and an event time."""
    fields = rec.parse_ticket_records(records).where(F.col("line").isNotNull())
    return fields.where((F.col("plate_id") != F.lit("")) & F.col("event_time").isNotNull())


def plate_sessions(records: DataFrame, output_path: str, checkpoint_path: str, gap_seconds: int = 1800,
                   trigger=None) -> StreamingQuery:
    """Activity of each plate from which ``read_plate_sessions`` builds its sessions; every record counts, however late.

    The state and each batch's output hold one row per plate and touched slice of
    time, so a plate with very many records is spread over tasks, and sessions that
    got no new record are not written again.
    """
    slices = active_slices(plate_times(records), F.col("plate_id"), F.col("event_time"), gap_seconds)
    return BatchFolders(output_path, {"slices": lambda b: b}).start(slices, checkpoint_path, "update", trigger)


def read_plate_sessions(spark: SparkSession, output_path: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per plate so far: a record more than the gap after the previous one starts a new session."""
    slices = read_latest_per_key(spark, f"{output_path}/slices", SLICE_SCHEMA, ["key", "slice"])
    return join_slices(slices, gap_seconds).withColumnRenamed("key", "plate_id")


def closed_plate_sessions(records: DataFrame, output_path: str, checkpoint_path: str, gap: str = "30 minutes",
                          lateness: str = "6 hours", trigger=None) -> StreamingQuery:
    """Sessions per plate, each appended once when the latest event time is ``lateness`` past its end.

    Closed sessions leave the state; a record that comes later still is dropped.
    """
    timed = plate_times(records).withWatermark("event_time", lateness)
    grouped = timed.groupBy("plate_id", F.session_window("event_time", gap)).count()
    rows = grouped.select("plate_id", F.col("session_window.start").alias("session_start"),
                          F.col("session_window.end").alias("session_end"), F.col("count").alias("records"))
    return start_append(rows, output_path, checkpoint_path, trigger)


# ----------------------------------------------------------------------------- parsing and scoring

def parse_flowers_in_batches(records: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Flower records parsed batch by batch; accepted and rejected rows each written per batch id."""
    parsed = rec.parse_flower_records(records)
    outputs = {"accepted": rec.accepted_flowers, "rejects": rec.rejected_flowers}
    return BatchFolders(output_path, outputs).start(parsed, checkpoint_path, "append", trigger)


def score_flowers(records: DataFrame, model: PipelineModel, output_path: str, checkpoint_path: str,
                  trigger=None) -> StreamingQuery:
    """Parse flower records and predict their class with a saved model; rejects kept beside predictions."""
    outputs = {
        "predictions": lambda b: model.transform(rec.accepted_flowers(b)).select("record_offset", "predicted_class"),
        "rejects": rec.rejected_flowers,
    }
    return BatchFolders(output_path, outputs).start(rec.parse_flower_records(records), checkpoint_path, "append",
                                                    trigger)


def ticket_model_inputs(records: DataFrame) -> DataFrame:
    """Ticket records unpacked and typed for the location model; non-JSON records keep ``line`` NULL."""
    fields = rec.parse_ticket_records(records)
    return fields.withColumns({
        "summons_number": parse_double(F.col("summons_number")),
        "street_code1": parse_double(F.col("street_code1")).cast("float"),
        "street_code2": parse_double(F.col("street_code2")).cast("float"),
        "street_code3": parse_double(F.col("street_code3")).cast("float"),
        "registration_state": F.when(F.col("registration_state") != F.lit(""), F.col("registration_state")),
        "issuing_agency": F.when(F.col("issuing_agency") != F.lit(""), F.col("issuing_agency")),
        "record_location": F.col("violation_location"),
    }).drop("violation_location")


def scored_tickets(records: DataFrame, model: PipelineModel, *also: str) -> DataFrame:
    """Ticket records scored with the location model: NULL or unseen state/agency rows are dropped; ``also`` names more columns."""
    inputs = ticket_model_inputs(records).where(F.col("line").isNotNull())
    scored = model.transform(inputs)
    return scored.select("record_offset", F.col("predicted_label").cast("int").alias("predicted_location"),
                         "record_location", *also)


def score_tickets(records: DataFrame, model: PipelineModel, output_path: str, checkpoint_path: str,
                  trigger=None) -> StreamingQuery:
    """Predict each ticket record's precinct with a saved model; non-JSON records go to rejects."""
    inputs = ticket_model_inputs(records)

    def predictions(batch: DataFrame) -> DataFrame:
        scored = model.transform(batch.where(F.col("line").isNotNull()))
        return scored.select("record_offset", F.col("predicted_label").cast("int").alias("predicted_location"))

    outputs = {
        "predictions": predictions,
        "rejects": lambda b: b.where(F.col("line").isNull()).select("record_offset", "record_value"),
    }
    return BatchFolders(output_path, outputs).start(inputs, checkpoint_path, "append", trigger)


def unpack_with_figures(records: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Unpacks ticket records and stores the figures of every batch that had any.

    Each batch writes ``records/batch_id=<n>/outcome=accepted`` and ``=rejected`` in
    one pass, which also observes the offsets and numbers of its records.  They go to
    ``figures`` with the ``seconds`` from the batch's start until that output was written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        start, seen = time.perf_counter(), Observation()
        parsed = rec.parse_ticket_records(batch).select("record_offset", *rec.TICKET_COLUMNS, "record_value", "line").observe(
            seen, F.min("record_offset").alias("first_offset"), F.max("record_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("line").isNull()).alias("rejected"))
        parsed.withColumn("outcome", F.when(F.col("line").isNull(), "rejected").otherwise("accepted")).write.mode(
            "overwrite").partitionBy("outcome").parquet(f"{output_path}/records/batch_id={batch_id}")
        figures = seen.get
        if figures["records"]:
            row = (batch_id, *(figures[n] for n in FIGURE_SCHEMA.fieldNames()[1:-1]), time.perf_counter() - start)
            batch.sparkSession.createDataFrame([row], FIGURE_SCHEMA).drop("batch_id").write.mode("overwrite").parquet(
                f"{output_path}/figures/batch_id={batch_id}")

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def accuracy_figures(scored: DataFrame) -> DataFrame:
    """completed (records with a whole-number location), correct, and their ratio."""
    location = parse_whole(F.col("record_location"), "bigint")
    return scored.agg(
        F.count(location).alias("completed"),
        F.count_if(location == F.col("predicted_location")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("completed")))


def running_accuracy(records: DataFrame, model: PipelineModel, output_path: str, checkpoint_path: str,
                     trigger=None) -> StreamingQuery:
    """Running completed/correct/accuracy over the scored ticket stream, one row per batch."""
    figures = accuracy_figures(scored_tickets(records, model))
    return BatchFolders(output_path, {"figures": lambda b: b}).start(figures, checkpoint_path, "complete", trigger)


# ----------------------------------------------------------------------------- objects and notices

def object_line_counts(objects: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """LF count of each arriving object, with its upload time."""
    counts = objects.select("object_path", lf_count(F.col("content")).alias("newline_count"), "uploaded_at")
    return start_append(counts, output_path, checkpoint_path, trigger)


def upload_notifications(objects: DataFrame, topic_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """One notification message per arriving object, its name encoded as UTF-8 bytes."""
    messages = objects.select(F.col("object_path").alias("published_for"),
                              F.encode(F.col("object_path"), "UTF-8").alias("data"))
    return start_append(messages, topic_path, checkpoint_path, trigger)


NOTICE_SCHEMA = StructType([StructField("message_id", StringType()), StructField("object_name", StringType()),
                            StructField("found", BooleanType()),
                            StructField("newline_count", LongType())])


def _newest_counts(counts: DataFrame) -> DataFrame:
    """Per path the row with the latest ``content_since``, then the greatest ``change_id``."""
    values = F.struct("newline_count", "content_since", "change_id")
    return counts.groupBy("object_path").agg(F.max_by(values, F.struct("content_since", "change_id")).alias("v")).select(
        "object_path", "v.*")


def maintain_object_counts(changes: DataFrame, output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Keep the LF count of every object that ``changes`` adds, replaces or deletes (NULL content).

    Per path the change with the latest ``changed_at`` wins, then the greatest
    ``change_id``, in whatever order changes arrive.  A batch reads the contents of
    its own changes and writes one row for each path that it touches; there is no state.
    """
    counts = changes.select("object_path", lf_count(F.col("content")).alias("newline_count"),
                            F.col("changed_at").alias("content_since"), "change_id")
    return BatchFolders(output_path, {"counts": lambda b: b}, _newest_counts).start(counts, checkpoint_path, "append", trigger)


def read_object_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """``object_path``, ``newline_count`` and ``content_since`` of every changed object; deleted ones have no count."""
    return _newest_counts(read_appended(spark, f"{output_path}/counts", COUNT_SCHEMA)).drop("change_id")


def notified_line_counts(notices: DataFrame, counts: Callable[[SparkSession], DataFrame], output_path: str,
                         checkpoint_path: str, dedupe_within: str | None = None, trigger=None) -> StreamingQuery:
    """For each notice (deliveries sharing a message id are one), the LF count of the object it names.

    ``counts`` is called in every batch and gives the table of ``object_path`` and
    ``newline_count`` at that time.  It may first bring that table up to date, so
    that an object stored just before its notice is found while no batch reads the
    contents of old objects again.

    Deduplication keeps every message id seen in state, so a redelivery is
    dropped however late it comes; ``dedupe_within`` bounds that state with a
    watermark on publish time instead.  Notices naming missing objects are also
    written to ``missing``.
    """
    if dedupe_within:
        unique = notices.withWatermark("publish_time", dedupe_within).dropDuplicatesWithinWatermark(["message_id"])
    else:
        unique = notices.dropDuplicates(["message_id"])
    named = unique.select("message_id", utf8_or_null(F.col("data")).alias("object_name"))

    def look_up(batch: DataFrame) -> DataFrame:
        stored = counts(batch.sparkSession).where(F.col("newline_count").isNotNull()).select(
            F.col("object_path").alias("_path"), "newline_count")
        return batch.join(stored, F.col("object_name") == F.col("_path"), "left").select(
            "message_id", "object_name", F.col("_path").isNotNull().alias("found"), "newline_count")

    outputs = {"counts": lambda b: b, "missing": lambda b: b.where(~F.col("found"))}
    return BatchFolders(output_path, outputs, look_up).start(named, checkpoint_path, "append", trigger)
