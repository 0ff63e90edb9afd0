"""Notices and objects matched as streams cut into batches in different ways."""

import datetime as dt

from quarry.jobs import arrivals
from quarry.sources.topics import stream_folder
from quarry.streaming.matching import MATCH_SCHEMA, match_notices
from quarry.streaming.sinks import read_appended, run_to_end
from tests.batches import append_in_order
from tests.oracle import assert_matches_sql, rows_of_spark

START = dt.datetime(2026, 7, 1)
HOUR = dt.timedelta(hours=1)
TICK = dt.timedelta(microseconds=1)


def run(spark, notices, objects, scratch, name, files):
    folders = [f"{scratch}/{name}-{side}" for side in ("notices", "objects")]
    append_in_order(notices, "publish_time", folders[0], files[0])
    append_in_order(objects, "uploaded_at", folders[1], files[1])
    streams = [stream_folder(spark, f, df.schema, max_files_per_trigger=1) for f, df in zip(folders, (notices, objects))]
    run_to_end(match_notices(*streams, f"{scratch}/{name}-out", f"{scratch}/{name}-checkpoint"))
    return read_appended(spark, f"{scratch}/{name}-out/matches", MATCH_SCHEMA)


def test_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(arrivals.notice_object_join_stream(spark, tables), arrivals.NOTICE_OBJECT_JOIN_SQL, tables)


def test_rows_do_not_depend_on_batches(spark, sf001, scratch):
    notices, objects = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("object_notifications", "bucket_objects"))
    for name, files in {"notices-ahead": (2, 5), "objects-ahead": (5, 1)}.items():
        assert_matches_sql(run(spark, notices, objects, scratch, name, files), arrivals.NOTICE_OBJECT_JOIN_SQL, sf001)


def test_bounds_are_exact(spark, scratch):
    # Made up for this test: pairs at and just past the bound, on both sides, and a redelivery long after the first delivery.
    offsets = {"at": HOUR, "past": HOUR + TICK, "before": -HOUR, "long before": -HOUR - TICK}
    day = 2 * dt.timedelta(days=1)
    rows = [(k, f"m{k}", bytearray(name.encode()), START + day) for k, name in enumerate(offsets)]
    rows += [(10, "m0", bytearray(b"at"), START + 3 * day), (11, "bad", bytearray(b"\xff"), START + day),
             (12, "edge", bytearray(b"none"), START + 3 * day - HOUR), (13, "gone", bytearray(b"none"), START + 3 * day - HOUR - TICK)]
    notices = spark.createDataFrame(rows, "delivery_id long, message_id string, data binary, publish_time timestamp")
    objects = spark.createDataFrame([(name, bytearray(b"a\nb\n"), START + day + offset) for name, offset in offsets.items()]
                                    + [("last", bytearray(), START + 3 * day)], "object_path string, content binary, uploaded_at timestamp")
    want = {("m0", True), ("m1", False), ("m2", True), ("m3", False), ("gone", False)}
    for name, files in {"one": (1, 1), "many": (8, 5), "late objects": (1, 5)}.items():
        found = run(spark, notices, objects, scratch, name, files)
        assert {(r.message_id, r.found) for r in found.collect()} == want
        assert found.count() == len(want)
        assert {r.newline_count for r in found.where("found").collect()} == {2}


def test_restart_repeats_and_loses_nothing(spark, sf001, scratch):
    notices, objects = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("object_notifications", "bucket_objects"))
    append_in_order(notices, "publish_time", f"{scratch}/n", 3)
    append_in_order(objects.where("uploaded_at < timestamp'2026-10-01'"), "uploaded_at", f"{scratch}/o", 2)

    def go():
        streams = [stream_folder(spark, f, df.schema, max_files_per_trigger=1) for f, df in ((f"{scratch}/n", notices), (f"{scratch}/o", objects))]
        run_to_end(match_notices(*streams, f"{scratch}/out", f"{scratch}/checkpoint"))
        return rows_of_spark(read_appended(spark, f"{scratch}/out/matches", MATCH_SCHEMA))

    first = go()
    assert go() == first
    append_in_order(objects.where("uploaded_at >= timestamp'2026-10-01'"), "uploaded_at", f"{scratch}/o", 2)
    assert set(first) < set(go())
    assert_matches_sql(read_appended(spark, f"{scratch}/out/matches", MATCH_SCHEMA), arrivals.NOTICE_OBJECT_JOIN_SQL, sf001)
