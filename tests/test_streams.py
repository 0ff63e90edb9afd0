"""Streams equal their batch answers across a stop and a restart from the same checkpoint."""

import glob
import os
import shutil
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.jobs import models, streams
from quarry.operators import records as rec
from quarry.operators.objects import newline_counts
from quarry.streaming import flows
from quarry.streaming.sinks import (
    BatchFolders, batch_ids, read_appended, read_latest_batch, read_latest_per_key, run_to_end, stop_after_batch,
)
from quarry.sources.topics import stream_folder
from tests.oracle import assert_matches_sql


def arrive(spark, df, folder):
    """Write ``df`` as one new Parquet file in ``folder``, as an upstream producer would."""
    staging = f"/tmp/stage-{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    shutil.copy(part, os.path.join(folder, f"arrival-{uuid.uuid4().hex}.parquet"))


def two_arrivals(spark, table_path, key, folder):
    df = spark.read.parquet(table_path)
    cut = df.approxQuantile(key, [0.5], 0.0)[0]
    return df.schema, df.where(F.col(key) < cut), df.where(F.col(key) >= cut)


def run_twice(spark, scratch, table_path, key, start):
    """Run a stream over the first half, stop, add the second half, restart from the checkpoint."""
    folder = f"{scratch}/source"
    schema, first, second = two_arrivals(spark, table_path, key, folder)
    arrive(spark, first, folder)
    run_to_end(start(stream_folder(spark, folder, schema), f"{scratch}/out", f"{scratch}/ck"))
    arrive(spark, second, folder)
    run_to_end(start(stream_folder(spark, folder, schema), f"{scratch}/out", f"{scratch}/ck"))
    return f"{scratch}/out"


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_resumes_without_loss_or_repeat(spark, sf01, scratch):
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset", flows.ingest_topic)
    want = spark.read.parquet(topic).select("record_offset", "topic", "record_key", "record_value")
    same_rows(spark.read.parquet(out), want)


def test_windowed_counts_match_sql_across_restart(spark, sf01, scratch):
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset", flows.windowed_counts)
    got = read_latest_per_key(spark, f"{out}/windows", flows.WINDOW_SCHEMA, ["window_start"])
    assert_matches_sql(got, streams.STREAM_TUMBLING_COUNTS_SQL, sf01)


def test_sliding_counts_match_sql(spark, sf01):
    assert_matches_sql(streams.stream_sliding_counts(spark, sf01), streams.STREAM_SLIDING_COUNTS_SQL, sf01)


def test_sessions_match_sql_across_restart(spark, sf01, scratch):
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset", flows.plate_sessions)
    assert_matches_sql(flows.read_plate_sessions(spark, out), streams.STREAM_SESSION_COUNTS_SQL, sf01)


def test_session_gap_is_inclusive(spark, scratch):
    # Made-up ticket records for one plate at 00:00, 00:30 and 01:00:01.
    line = '{"message":"x","spam":"1,PLATE1,NY"}'
    rows = [(i, "ticket-records", line, f"2026-07-01 {t}") for i, t in enumerate(["00:00:00", "00:30:00", "01:00:01"])]
    df = spark.createDataFrame(rows, "record_offset bigint, topic string, record_value string, event_time string") \
        .withColumn("event_time", F.to_timestamp("event_time"))
    folder = f"{scratch}/src"
    arrive(spark, df, folder)
    run_to_end(flows.plate_sessions(stream_folder(spark, folder, df.schema), f"{scratch}/o", f"{scratch}/c"))
    got = sorted(r.records for r in flows.read_plate_sessions(spark, f"{scratch}/o").collect())
    assert got == [1, 2]


def test_drain_counts_then_rerun_reads_nothing(spark, sf01, scratch):
    topic = f"{sf01}/topic_records.parquet"
    folder = f"{scratch}/source"
    df = spark.read.parquet(topic)
    arrive(spark, df, folder)
    q = run_to_end(flows.drain_counts(stream_folder(spark, folder, df.schema), f"{scratch}/out", f"{scratch}/ck"))
    got = read_latest_batch(spark, f"{scratch}/out/counts", streams.TOPIC_COUNT_SCHEMA)
    assert_matches_sql(got, streams.STREAM_DRAIN_COUNTS_SQL, sf01)
    assert sum(p["numInputRows"] for p in q.recentProgress) == df.count()
    again = run_to_end(flows.drain_counts(stream_folder(spark, folder, df.schema), f"{scratch}/out", f"{scratch}/ck"))
    assert sum(p["numInputRows"] for p in again.recentProgress) == 0


def test_batch_writer_is_idempotent_per_batch_id(spark, scratch):
    # A retried batch: the same made-up rows written twice under one batch id.
    writer = BatchFolders(f"{scratch}/o", {"rows": lambda b: b})
    batch = spark.range(5)
    writer(batch, 3)
    writer(batch, 3)
    assert spark.read.parquet(f"{scratch}/o/rows").count() == 5


def test_micro_batch_parse_equals_batch_parse(spark, sf01, scratch):
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset", flows.parse_flowers_in_batches)
    parsed = rec.parse_flower_records(spark.read.parquet(topic))
    same_rows(read_appended(spark, f"{out}/accepted", streams.FLOWER_SCHEMA), rec.accepted_flowers(parsed))
    rejects = read_appended(spark, f"{out}/rejects", rec.rejected_flowers(parsed).schema)
    same_rows(rejects, rec.rejected_flowers(parsed))


def test_flower_scoring_equals_batch_scoring(spark, sf01, scratch):
    model_path = f"{scratch}/model"
    models.flower_model_training(spark, sf01, model_path)
    model = PipelineModel.load(model_path)
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset",
                    lambda s, o, c: flows.score_flowers(s, model, o, c))
    got = read_appended(spark, f"{out}/predictions", streams.PREDICTED_CLASS_SCHEMA)
    accepted = rec.accepted_flowers(rec.parse_flower_records(spark.read.parquet(topic)))
    want = model.transform(accepted).select("record_offset", "predicted_class")
    same_rows(got, want)
    joined = got.join(accepted, "record_offset")
    hit = joined.agg(F.avg((F.col("predicted_class") == F.col("classn")).cast("double"))).first()[0]
    top = accepted.groupBy("classn").count().agg(F.max("count")).first()[0] / accepted.count()
    assert hit > top


def test_ticket_scoring_and_running_accuracy_equal_batch(spark, sf01, scratch):
    model_path = f"{scratch}/model"
    models.ticket_location_training(spark, sf01, model_path)
    model = PipelineModel.load(model_path)
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset", lambda s, o, c: flows.score_tickets(s, model, o, c))
    got = read_appended(spark, f"{out}/predictions", streams.PREDICTED_LOCATION_SCHEMA)
    batch = flows.scored_tickets(spark.read.parquet(topic), model)
    same_rows(got, batch.select("record_offset", "predicted_location"))
    acc_out = run_twice(spark, f"{scratch}/acc", topic, "record_offset",
                        lambda s, o, c: flows.running_accuracy(s, model, o, c))
    running = read_latest_batch(spark, f"{acc_out}/figures", streams.ACCURACY_SCHEMA).collect()
    assert running == flows.accuracy_figures(batch).collect()


def test_object_streams_count_each_object_once(spark, sf01, scratch):
    objects = f"{sf01}/bucket_objects.parquet"
    out = run_twice(spark, f"{scratch}/a", objects, "size_bytes", flows.object_line_counts)
    assert_matches_sql(spark.read.parquet(out), streams.UPLOAD_LINE_COUNT_STREAM_SQL, sf01)
    out = run_twice(spark, f"{scratch}/b", objects, "size_bytes", flows.upload_notifications)
    assert_matches_sql(spark.read.parquet(out), streams.UPLOAD_NOTIFICATION_STREAM_SQL, sf01)


def test_notified_counts_once_per_message_across_restart(spark, sf01, scratch):
    notices = f"{sf01}/object_notifications.parquet"
    counts = newline_counts(spark.read.parquet(f"{sf01}/bucket_objects.parquet"))
    out = run_twice(spark, scratch, notices, "delivery_id",
                    lambda s, o, c: flows.notified_line_counts(s, lambda session: counts, o, c))
    got = read_appended(spark, f"{out}/counts", flows.NOTICE_SCHEMA)
    assert_matches_sql(got, streams.NOTIFIED_LINE_COUNT_STREAM_SQL, sf01)
    missing = read_appended(spark, f"{out}/missing", flows.NOTICE_SCHEMA)
    assert missing.count() == got.where(~F.col("found")).count()


def test_watermark_drops_rows_for_closed_windows(spark, scratch):
    # Made-up records arriving in four files, each read as its own batch.
    folder = f"{scratch}/src"
    schema = "record_offset bigint, topic string, event_time timestamp"
    arrivals = [["00:05", "02:00"], ["00:10"], ["00:15"], ["05:00"]]
    offset = 0
    for times in arrivals:
        rows = []
        for t in times:
            rows.append((offset, "t", f"2026-07-01 {t}:00"))
            offset += 1
        df = spark.createDataFrame(rows, "record_offset bigint, topic string, event_time string") \
            .withColumn("event_time", F.to_timestamp("event_time"))
        arrive(spark, df, folder)
    source = stream_folder(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)
    q = run_to_end(flows.watermarked_counts(source, f"{scratch}/o", f"{scratch}/c"))
    got = {r.window_start.strftime("%H:%M"): r.records for r in spark.read.parquet(f"{scratch}/o").collect()}
    dropped = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
    assert "05:00" not in got
    assert got.get("02:00") == 1
    assert got["00:00"] + dropped == 3


def test_notified_counts_from_a_count_table(spark, sf01, scratch):
    notices = f"{sf01}/object_notifications.parquet"
    objects = spark.read.parquet(f"{sf01}/bucket_objects.parquet")
    counted = f"{scratch}/counted"
    folder = f"{scratch}/objects"
    arrive(spark, objects, folder)
    run_to_end(flows.object_line_counts(stream_folder(spark, folder, objects.schema), counted, f"{scratch}/ck1"))
    table = spark.read.parquet(counted)
    out = run_twice(spark, f"{scratch}/n", notices, "delivery_id",
                    lambda s, o, c: flows.notified_line_counts(s, lambda session: table, o, c))
    got = read_appended(spark, f"{out}/counts", flows.NOTICE_SCHEMA)
    assert_matches_sql(got, streams.NOTIFIED_LINE_COUNT_STREAM_SQL, sf01)


def test_bounded_sessions_emit_only_exact_sessions(spark, sf01, scratch):
    topic = f"{sf01}/topic_records.parquet"
    out = run_twice(spark, scratch, topic, "record_offset",
                    lambda s, o, c: flows.closed_plate_sessions(s, o, c, lateness="7 days"))
    emitted = spark.read.parquet(out)
    exact = streams.ticket_plate_sessions(spark, sf01)
    assert emitted.count() > 0
    assert emitted.select(*exact.columns).exceptAll(exact).count() == 0


def test_batches_write_only_sessions_with_new_records(spark, scratch):
    # Made-up ticket records: a plate with many records in the first file, another plate in the second.
    rows = spark.range(5000).select(
        F.col("id").alias("record_offset"), F.lit("ticket-records").alias("topic"),
        F.concat(F.lit('{"spam":"1,'), F.when(F.col("id") < 4990, "HOT").otherwise("COLD"), F.lit(',NY"}')).alias("record_value"),
        F.timestamp_seconds(F.col("id") * 60).alias("event_time"))
    for part in ("record_offset < 4990", "record_offset >= 4990"):
        arrive(spark, rows.where(part), f"{scratch}/in")
        run_to_end(flows.plate_sessions(stream_folder(spark, f"{scratch}/in", rows.schema), f"{scratch}/o", f"{scratch}/c"))
    slices = spark.read.schema("key string, slice long, batch_id int").parquet(f"{scratch}/o/slices")
    assert slices.where("key = 'HOT'").select("batch_id").distinct().count() == 1
    assert slices.where("key = 'HOT'").count() == 4990 // 30 + 1
    found = {r["plate_id"]: r["records"] for r in flows.read_plate_sessions(spark, f"{scratch}/o").collect()}
    assert found == {"HOT": 4990, "COLD": 10}


def test_object_counts_do_not_depend_on_batches(spark, sf01, scratch):
    changes = f"{sf01}/object_changes.parquet"
    out = run_twice(spark, scratch, changes, "change_id", flows.maintain_object_counts)
    got = flows.read_object_counts(spark, out).where("newline_count is not null")
    paths = spark.read.parquet(changes).select("object_path").distinct()
    same_rows(got, streams.object_count_table(spark, sf01).join(paths, "object_path", "left_semi"))
    assert_matches_sql(streams.object_count_table(spark, sf01), streams.OBJECT_COUNT_TABLE_SQL, sf01)


def test_object_stored_just_before_its_notice_is_counted(spark, scratch):
    # Made-up objects and notices, in the order in which they would arrive.
    tables = f"{scratch}/tables"
    for name in ("a", "b"):
        stored = spark.createDataFrame([(name, bytearray(b"1\n2\n"))], "object_path string, content binary").withColumn(
            "uploaded_at", F.current_timestamp())
        arrive(spark, stored, f"{tables}/bucket_objects.parquet")
        notice = spark.createDataFrame([(name, bytearray(name.encode()))], "message_id string, data binary")
        arrive(spark, notice, f"{tables}/object_notifications.parquet")
        found = streams.notified_line_count_stream(spark, tables).collect()
        assert {(r["object_name"], r["newline_count"]) for r in found} >= {(name, 2)}
    assert len(found) == 2


def test_limited_batches_return_every_row(spark, sf01, scratch):
    topic = spark.read.parquet(f"{sf01}/topic_records.parquet")
    for part in range(3):
        arrive(spark, topic.where(F.col("record_offset") % 3 == part), f"{scratch}/in")
    source = stream_folder(spark, f"{scratch}/in", topic.schema, max_bytes_per_trigger=1)
    stop_after_batch(flows.parse_flowers_in_batches(source, f"{scratch}/o", f"{scratch}/c", {"processingTime": "1 hour"}))
    assert len(batch_ids(spark, f"{scratch}/o/accepted")) == 1
    run_to_end(flows.parse_flowers_in_batches(source, f"{scratch}/o", f"{scratch}/c"))
    assert len(batch_ids(spark, f"{scratch}/o/accepted")) == 3
    same_rows(read_appended(spark, f"{scratch}/o/accepted", streams.FLOWER_SCHEMA),
              rec.accepted_flowers(rec.parse_flower_records(topic)))


def test_late_records_per_closed_window(spark):
    # Made-up records: of three in the first hour the stream counted one.
    times = ["00:05", "00:10", "00:20", "01:30", "02:30"]
    records = spark.createDataFrame([(f"2026-07-01 {t}:00",) for t in times], "t string").select(F.to_timestamp("t").alias("event_time"))
    counted = spark.createDataFrame([("2026-07-01 00:00:00", 1)], "t string, records long").select(
        F.to_timestamp("t").alias("window_start"), "records")
    found = {r["window_start"].hour: (r["arrived"], r["late"]) for r in streams.late_records(records, counted, "10 minutes").collect()}
    assert found == {0: (3, 2), 1: (1, 1)}


def test_closed_sessions_match_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_matches_sql(streams.plate_sessions_bounded_lateness(spark, tables), streams.CLOSED_PLATE_SESSIONS_SQL, tables)
