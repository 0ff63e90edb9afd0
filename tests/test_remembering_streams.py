"""Streams that remember spells, weeks and figures from batch to batch, cut into batches in different ways."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.jobs import arrivals, models
from quarry.operators.records import accepted_flowers, parse_flower_records, parse_ticket_records
from quarry.operators.sketches import distinct_between, distinct_per_period, hourly_sketches
from quarry.operators.topics import first_deliveries
from quarry.sources.topics import stream_folder
from quarry.streaming.flows import FIGURE_SCHEMA, scored_tickets, unpack_with_figures
from quarry.streaming.learning import PREDICTION_SCHEMA, learn_weekly
from quarry.streaming.sinks import read_appended, run_to_end
from quarry.streaming.spells import SPELL_SCHEMA, accuracy_spells
from tests.batches import append_in_order
from tests.oracle import rows_of_spark

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def topic(spark, sf01):
    return spark.read.parquet(f"{sf01}/topic_records.parquet").persist()


@pytest.fixture(scope="module")
def location_model(spark, sf01, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "location")
    models.ticket_location_training(spark, sf01, path)
    return PipelineModel.load(path)


def in_batches(spark, topic, scratch, start, runs=(3, 2)):
    """Runs a stream over the topic in one-file batches, stopped and started again between ``runs``."""
    middle = topic.agg(F.percentile_approx("record_offset", 0.4)).first()[0]
    for files, part in zip(runs, (topic.where(F.col("record_offset") <= middle), topic.where(F.col("record_offset") > middle))):
        append_in_order(part, "record_offset", f"{scratch}/topic", files)
        run_to_end(start(stream_folder(spark, f"{scratch}/topic", topic.schema, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/checkpoint"))
    return f"{scratch}/out"


def test_accuracy_spells_equal_brute_force(spark, topic, location_model, scratch):
    scored = scored_tickets(topic, location_model, "publish_time").where("record_location rlike '^[0-9]+$'").collect()
    end, want, by_precinct = topic.agg(F.max("publish_time")).first()[0], [], {}
    for row in scored:
        by_precinct.setdefault(int(row.record_location), []).append((row.publish_time, row.predicted_location == int(row.record_location)))
    for precinct, rows in by_precinct.items():
        rows.sort()
        cuts = [0, *(k for k in range(1, len(rows)) if rows[k][0] - rows[k - 1][0] > DAY), len(rows)]
        spells = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
        want += [(precinct, s[0][0], s[-1][0], len(s), sum(hit for _, hit in s)) for s in spells if s[-1][0] + DAY < end]
    out = in_batches(spark, topic, scratch, lambda r, *paths: accuracy_spells(r, location_model, *paths))
    closed = read_appended(spark, f"{out}/closed", SPELL_SCHEMA)
    assert sorted(tuple(r) for r in closed.drop("accuracy").collect()) == sorted(want)
    still_open = spark.read.parquet(f"{out}/open/batch_id=4")
    assert sum(r.completed for r in (*closed.collect(), *still_open.collect())) == len(scored)


def test_batch_figures_add_up(spark, topic, scratch):
    out = in_batches(spark, topic, scratch, unpack_with_figures)
    figures = read_appended(spark, f"{out}/figures", FIGURE_SCHEMA).orderBy("batch_id").collect()
    tickets = parse_ticket_records(topic).select("record_offset", "line").collect()
    assert len(figures) == 5 and all(r.seconds > 0 for r in figures)
    assert all(a.last_offset < b.first_offset for a, b in zip(figures, figures[1:]))
    for row in figures:
        own = [t for t in tickets if row.first_offset <= t.record_offset <= row.last_offset]
        assert (row.records, row.rejected) == (len(own), sum(t.line is None for t in own))
    assert sum(r.records for r in figures) == len(tickets) == spark.read.parquet(f"{out}/records").count()


def test_weekly_learning_does_not_depend_on_batches(spark, sf01, topic, scratch):
    whole = arrivals.flower_stream_learning(spark, sf01)
    out = in_batches(spark, topic, scratch, lambda r, *paths: learn_weekly(r, arrivals.FLOWER_CLASSES, *paths))
    assert rows_of_spark(read_appended(spark, f"{out}/predictions", PREDICTION_SCHEMA)) == rows_of_spark(whole)
    firsts = accepted_flowers(parse_flower_records(first_deliveries(topic))).where("NOT isnan(sepal_length + sepal_width + petal_length + petal_width)")
    assert whole.count() == firsts.count()
    judged = whole.join(firsts, "record_offset").where(F.col("classn").isin(arrivals.FLOWER_CLASSES) & (F.col("model_version") >= 8))
    assert judged.where("predicted_class = classn").count() >= 0.8 * judged.count() > 0
    assert whole.where("(model_version = 0) != (predicted_class IS NULL)").count() == 0


def test_sketches_merge_into_any_period(spark, topic):
    tickets = parse_ticket_records(topic).where("plate_id != ''")
    parts = [tickets.where(F.col("record_offset") % 3 == k) for k in range(3)]
    stored = None
    for part in parts:
        stored = hourly_sketches(part, F.col("event_time"), F.col("plate_id"), stored)
    found = {(r.period, r.period_start): r for r in distinct_per_period(stored).collect()}
    for period in ("hour", "day", "month"):
        exact = tickets.where("event_time IS NOT NULL").groupBy(F.date_trunc(period, "event_time").alias("start")).agg(
            F.count("*").alias("records"), F.count_distinct("plate_id").alias("plates")).collect()
        for row in exact:
            own = found.pop((period, row.start))
            assert own.records == row.records and abs(own.distinct - row.plates) <= max(1, 0.05 * row.plates)
    assert not found
    start, end = dt.datetime(2026, 8, 1), dt.datetime(2026, 9, 15)
    span = tickets.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    one = distinct_between(stored, start, end).first()
    assert one.records == span.count() and abs(one.distinct - span.select("plate_id").distinct().count()) <= 0.05 * one.distinct


def test_large_sketches_stay_small_and_close(spark):
    rows = spark.range(300_000).select(F.timestamp_seconds(F.col("id") % 7200).alias("t"), F.col("id").cast("string").alias("plate"))
    sketches = hourly_sketches(rows.unionByName(rows), F.col("t"), F.col("plate")).persist()
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    assert abs(distinct_per_period(sketches, ("day",)).first().distinct - 300_000) < 15_000
