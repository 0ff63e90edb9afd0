"""Plan shape: filters reach the scan, aggregates are partial, and Python runs only where intended."""

import pytest

from quarry.jobs import  records, tickets


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_ticket_filter_pushed_and_columns_pruned(spark, sf001):
    plan = plan_of(tickets.ticket_filtered_group_count(spark, sf001))
    assert "EqualTo(registration_state,NY)" in plan
    assert "GreaterThan(street_code1,10000)" in plan and "LessThan(street_code2,50000)" in plan
    assert "ReadSchema: struct<registration_state:string,issuing_agency:string,street_code1:int,street_code2:int>" in plan
    assert "partial_count" in plan


def test_preview_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(tickets.ticket_preview(spark, sf001))


def test_sessions_reduce_rows_before_their_shuffle(spark, sf001):
    from quarry.jobs import streams
    plan = plan_of(streams.ticket_plate_sessions(spark, sf001))
    assert "partial_min" in plan and not any(node in plan for node in PYTHON_NODES)
