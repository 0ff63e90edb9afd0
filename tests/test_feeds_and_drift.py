"""Merged ticket feeds, drift of measurements, and filled-in ticket locations."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.jobs import models, records
from quarry.operators.distributions import distribution_distances, running_totals
from quarry.operators.feeds import merge_feeds
from tests.oracle import assert_matches_sql, rows_of_spark


def test_merged_feeds_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(records.ticket_feed_merge(spark, tables), records.TICKET_FEED_MERGE_SQL, tables)


def test_loading_feeds_again_changes_nothing(spark, odd, scratch):
    first = records.ticket_feed_merge(spark, odd, output_path=f"{scratch}/first")
    again = records.ticket_feed_merge(spark, odd, f"{scratch}/first/outcome=merged", f"{scratch}/again")
    assert rows_of_spark(first) == rows_of_spark(again)
    rejected = spark.read.parquet(f"{scratch}/first/outcome=rejected")
    assert rejected.count() == rejected.where("summons_number IS NULL AND in_files").count() > 0


def test_feeds_merge_in_any_order(spark):
    schema = "a int, b string"
    left = spark.createDataFrame([(1, None), (1, None), (None, "x"), (2, "y ")], schema)
    right = spark.createDataFrame([(1, None), (2, "y"), (None, None)], schema)
    want = {(1, None, True, True), (None, "x", True, False), (2, "y ", True, False), (2, "y", False, True), (None, None, False, True)}
    both = merge_feeds({"left": left, "right": right}, ["a", "b"])
    later = merge_feeds({"left": left}, ["a", "b"], merge_feeds({"right": right}, ["a", "b"]))
    for merged in (both, later):
        assert {tuple(r) for r in merged.select("a", "b", "in_left", "in_right").collect()} == want


def test_drift_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(records.flower_stream_drift(spark, tables), records.FLOWER_STREAM_DRIFT_SQL, tables, digits=12)


def test_running_totals_cross_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("g"), (-F.col("id")).alias("o"), F.lit(2).alias("v"))
    totals = running_totals(rows.repartition(7), "g", "o", ["v"]).orderBy("g", "o").collect()
    for group in "012":
        assert [r["v_so_far"] for r in totals if r["g"] == group] == [2 * k + 2 for k in range(334 if group == "0" else 333)]


def test_distances_equal_brute_force(spark):
    rnd = random.Random(3)
    odd_values = [float("inf"), float("-inf"), float("nan"), None, 0.0, -0.0]
    sides = [[(rnd.choice([*odd_values, round(rnd.gauss(mean, 1), 1)] + [0.5] * 3), None) for _ in range(400)] for mean in (0, 1)]
    left, right = (spark.createDataFrame(rows, "x double, y double").repartition(5) for rows in sides)

    def brute(a, b):
        return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})

    values = [[x for x, _ in rows if x is not None and x == x] for rows in sides]
    for sides_, frames in ((values, (left, right)), (values[::-1], (right, left)), ((values[0],) * 2, (left, left.repartition(2)))):
        found = {r.feature: r for r in distribution_distances(*frames, ["x", "y"]).collect()}
        assert found["x"].distance == pytest.approx(brute(*sides_), abs=1e-12)
        assert (found["x"].n_left, found["x"].n_right) == tuple(map(len, sides_))
        assert (found["y"].n_left, found["y"].n_right, found["y"].distance) == (0, 0, None)


def test_filled_locations_keep_every_ticket(spark, sf001, scratch):
    tickets = spark.read.parquet(f"{sf001}/parking_tickets.parquet")
    filled = models.ticket_location_backfill(spark, sf001, output_path=f"{scratch}/filled")
    given = tickets.where("violation_location IS NOT NULL")
    assert rows_of_spark(filled.where("location_source = 'given'").drop("location_source")) == rows_of_spark(
        given.select("summons_number", "violation_location"))
    assert filled.count() == tickets.count()
    known = {r[0] for r in given.select("violation_location").distinct().collect()}
    assert {r[0] for r in filled.where("location_source = 'predicted'").select("violation_location").collect()} <= known
    sources = {r.location_source: r.tickets for r in spark.read.parquet(f"{scratch}/filled_sources").collect()}
    assert sum(sources.values()) == tickets.count() and sources["predicted"] > 0


def test_tickets_that_the_model_cannot_score_stay_without_a_location(spark, sf001, scratch):
    models.ticket_location_training(spark, sf001, f"{scratch}/model")
    row = spark.read.parquet(f"{sf001}/parking_tickets.parquet").where("registration_state = 'NY'").first().asDict()
    # Made up for this test: the same ticket without a precinct, with a state or an agency that is NULL or unknown, without street codes.
    changes = [{}, {}, {"registration_state": None}, {"issuing_agency": "?"}, {"registration_state": "??"},
               {"street_code1": None, "street_code2": None, "street_code3": None}, {"violation_location": 14}]
    schema = spark.read.parquet(f"{sf001}/parking_tickets.parquet").schema
    rows = [row | {"violation_location": None, "summons_number": 10 ** 9} | change for change in changes]
    tickets = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    filled = models.fill_locations(tickets, PipelineModel.load(f"{scratch}/model")).collect()
    assert sorted(r.location_source for r in filled) == ["given"] + ["missing"] * 3 + ["predicted"] * 3
    assert all((r.violation_location is None) == (r.location_source == "missing") for r in filled)
