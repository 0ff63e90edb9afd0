from quarry.jobs import flowers
from tests.oracle import assert_matches_sql


def test_flower_filtered_count_matches_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_matches_sql(flowers.flower_filtered_count(spark, tables), flowers.FLOWER_FILTERED_COUNT_SQL, tables)


def test_flower_filtered_count_pushes_filters(spark, sf01):
    plan = flowers.flower_filtered_count(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(classn,Iris-amoena)" in plan
    assert "ReadSchema: struct<sepal_width:double,petal_length:double,classn:string>" in plan
