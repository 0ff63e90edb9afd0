"""Late files after a restart, malformed records, and tables with unfitting names."""

import os
import time

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_double, parse_whole
from quarry.jobs import flowers, streams
from quarry.jobs import tickets as ticket_jobs
from quarry.operators.records import ticket_line
from quarry.operators.sessions import sessionize
from quarry.sources.objects import stream_object_files
from quarry.sources.topics import stream_folder
from quarry.streaming import flows
from quarry.streaming.sinks import run_to_end
from tests.oracle import assert_matches_sql


def test_topic_file_ten_days_old_is_read_after_restart(spark, sf01, scratch):
    topic = spark.read.parquet(f"{sf01}/topic_records.parquet").limit(300)
    folder = f"{scratch}/source"
    for day, part in ((0, "record_offset % 2 = 0"), (10, "record_offset % 2 = 1")):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        topic.where(part).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(f"{folder}/{name}", (time.time() - day * 86400,) * 2)
        run_to_end(flows.ingest_topic(stream_folder(spark, folder, topic.schema), f"{scratch}/out", f"{scratch}/ck"))
    landed = spark.read.parquet(f"{scratch}/out")
    assert landed.count() == landed.select("record_offset").distinct().count() == 300


def test_object_file_ten_days_old_is_read_after_restart(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for day, name in ((0, "new.txt"), (10, "old.txt")):
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write("one\ntwo\n")
        os.utime(f"{scratch}/in/{name}", (time.time() - day * 86400,) * 2)
        files = stream_object_files(spark, f"{scratch}/in")
        run_to_end(flows.object_line_counts(files, f"{scratch}/out", f"{scratch}/ck"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_ticket_line_needs_one_object_with_text(spark):
    # Records made up for this test.
    cases = {
        '{"message":"x","spam":"a,b"}': "a,b", '{"spam":"a"} trailing': None, '{"spam":"a"},{"spam":"b"}': None,
        '{"m":{"spam":"z"},"spam":7}': None, '{"sp\\u0061m":"c"}': "c", '{"spam":null}': None, '["spam"]': None,
        '{"spam":"a","x":1,"x":2}': "a", '{"spam":"a"}]': None, '{"spam":"cut': None, "": None, '{"m":1}': None, ' {"spam":""} ': ""}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", ticket_line(F.col("v")).alias("line")).collect()
    assert {r["v"]: r["line"] for r in rows} == cases


def test_numbers_do_not_end_in_a_line_end(spark):
    rows = spark.createDataFrame([("123\r",), ("123\n",), ("123",)], "v string")
    assert [r[0] for r in rows.select(parse_whole(F.col("v"))).collect()] == [None, None, 123]
    assert [r[0] for r in rows.select(parse_double(F.col("v"))).collect()] == [123.0] * 3


def test_large_locations_count_as_completed(spark):
    rows = spark.createDataFrame([("99999999999", 1), ("7", 7), ("x", 3)], "record_location string, predicted_location int")
    assert flows.accuracy_figures(rows).first()["completed"] == 2


def test_sessions_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(200_000).select(F.greatest(F.pmod(F.xxhash64("id"), F.lit(50)), F.lit(20)).cast("string").alias("k"),
                                       F.timestamp_seconds(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10_000_000))).alias("t"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = sessionize(rows, F.col("k"), F.col("t"), 600)
        rows.createOrReplaceTempView("session_rows")
        want = spark.sql("""
            WITH g AS (SELECT cast(k AS string) AS key, t, CASE WHEN t > lag(t) OVER w + INTERVAL 600 SECOND OR lag(t) OVER w IS NULL
                       THEN 1 ELSE 0 END AS fresh FROM session_rows WINDOW w AS (PARTITION BY k ORDER BY t)),
                 s AS (SELECT key, t, sum(fresh) OVER (PARTITION BY key ORDER BY t) AS n FROM g)
            SELECT key, min(t) AS session_start, max(t) + INTERVAL 600 SECOND AS session_end, count(*) AS records FROM s GROUP BY key, n""")
        assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("seconds", [0.01, 300.0])
def test_deadline_lands_everything_once(spark, sf01, seconds):
    rows = streams.topic_drain_deadline(spark, sf01, seconds).collect()
    counts = spark.read.parquet(f"{sf01}/topic_records.parquet").groupBy("topic").count().collect()
    assert {r["topic"]: r["records"] for r in rows} == {r["topic"]: r["count"] for r in counts}
    assert all(r["landed_in_time"] + r["landed_later"] == r["records"] for r in rows)
    assert seconds < 1 or all(r["landed_later"] == 0 for r in rows)
    assert not spark.streams.active


def test_flower_table_rename(spark, sf01):
    assert_matches_sql(flowers.flower_table_rename(spark, sf01), flowers.FLOWER_TABLE_RENAME_SQL, sf01)
    for names in (["a"], ["a", "b", "c", "d", "e", "A"]):
        with pytest.raises(ValueError):
            flowers.flower_table_rename(spark, sf01, names)


def test_imputing_jobs_take_empty_tables(spark, sf001, scratch):
    tickets = spark.read.parquet(f"{sf001}/parking_tickets.parquet")
    tickets.limit(0).write.parquet(f"{scratch}/none/parking_tickets.parquet")
    for job in (ticket_jobs.impute_mean, ticket_jobs.staged_fit_transform):
        empty = job(spark, f"{scratch}/none")
        assert empty.count() == 0 and empty.schema.simpleString() == job(spark, sf001).schema.simpleString()


def test_a_column_without_values_has_no_mean(spark, sf001, scratch):
    tickets = spark.read.parquet(f"{sf001}/parking_tickets.parquet")
    tickets.withColumn("street_code2", F.lit(None).cast("int")).write.parquet(f"{scratch}/parking_tickets.parquet")
    filled = ticket_jobs.impute_mean(spark, scratch)
    assert filled.where("street_code2 IS NOT NULL OR street_code1 IS NULL").count() == 0
