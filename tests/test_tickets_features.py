import pytest
from pyspark.sql import functions as F

from quarry.jobs import flowers, tickets
from quarry.plans import features as feat
from tests.oracle import assert_matches_sql

CASES = [
    ("ticket_model_columns", tickets.ticket_model_columns, tickets.TICKET_MODEL_COLUMNS_SQL),
    ("ticket_filtered", tickets.ticket_filtered_group_count, tickets.TICKET_FILTERED_GROUP_COUNT_SQL),
    ("ticket_preview", tickets.ticket_preview, tickets.TICKET_PREVIEW_SQL),
    ("ticket_daily", tickets.ticket_daily_counts_by_precinct, tickets.TICKET_DAILY_COUNTS_BY_PRECINCT_SQL),
    ("index_categories", tickets.index_categories_skip, tickets.INDEX_CATEGORIES_SKIP_SQL),
    ("impute_mean", tickets.impute_mean, tickets.IMPUTE_MEAN_SQL),
    ("staged", tickets.staged_fit_transform, tickets.STAGED_FIT_TRANSFORM_SQL),
    ("ticket_boroughs", tickets.ticket_borough_counts, tickets.TICKET_BOROUGH_COUNTS_SQL),
    ("ticket_conflicts", tickets.ticket_summons_conflicts, tickets.TICKET_SUMMONS_CONFLICTS_SQL),
    ("ticket_hours", tickets.ticket_hourly_counts, tickets.TICKET_HOURLY_COUNTS_SQL),
    ("ticket_top_plates", tickets.ticket_top_plates, tickets.TICKET_TOP_PLATES_SQL),
    ("flower_summary", flowers.flower_class_summary, flowers.FLOWER_CLASS_SUMMARY_SQL),
    ("index_labels", flowers.index_labels, flowers.INDEX_LABELS_SQL),
    ("assemble", flowers.assemble_features, flowers.ASSEMBLE_FEATURES_SQL),
    ("polynomial", flowers.expand_polynomial, flowers.EXPAND_POLYNOMIAL_SQL),
    ("scale", flowers.scale_features, flowers.SCALE_FEATURES_SQL),
    ("split", flowers.split_train_test, flowers.SPLIT_TRAIN_TEST_SQL),
    ("accuracy", flowers.evaluate_accuracy, flowers.EVALUATE_ACCURACY_SQL),
    ("weighted_f1", flowers.evaluate_weighted_f1, flowers.EVALUATE_WEIGHTED_F1_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, sf01, odd, name, job, sql):
    for tables in (sf01, odd):
        assert_matches_sql(job(spark, tables), sql, tables)


def test_polynomial_order_matches_spark_ml(spark):
    from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    df = spark.createDataFrame([(2.0, 3.0, 5.0, 7.0)], "a double, b double, c double, d double")
    for degree, cols in ((2, ["a", "b"]), (3, ["a", "b"]), (2, ["a", "b", "c", "d"]), (3, ["a", "b", "c", "d"])):
        ours = df.select(feat.polynomial_terms(cols, degree).alias("t")).first().t
        vec = VectorAssembler(inputCols=cols, outputCol="v").transform(df)
        theirs = PolynomialExpansion(degree=degree, inputCol="v", outputCol="p").transform(vec) \
            .select(vector_to_array("p").alias("p")).first().p
        assert ours == pytest.approx(theirs)
    assert df.select(feat.polynomial_terms(["a", "b"], 3).alias("t")).first().t == [2, 4, 8, 3, 6, 12, 9, 18, 27]


def test_label_index_ties_sort_as_text(spark):
    # Category values made up for the test.
    df = spark.createDataFrame([("10",), ("2",), ("7",), ("7",), (None,)], "v string")
    got = [(r.v, r.label_index) for r in feat.label_index_table(df, "v").orderBy("label_index").collect()]
    assert got == [("7", 0.0), ("10", 1.0), ("2", 2.0)]


def test_category_indexer_skips_null_and_unseen(spark):
    train = spark.createDataFrame([("10",), ("2",), ("7",), ("7",), (None,)], "v string")
    model = feat.category_indexer(["v"]).fit(train)
    test = spark.createDataFrame([("7",), ("99",), (None,)], "v string")
    assert [r.v for r in model.transform(test).collect()] == ["7"]


def test_scale_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "a double, b double")
    s = feat.sample_stddevs(df, ["a", "b"])
    got = [r.x for r in df.select(feat.scaled_array(["a", "b"], s).alias("x")).collect()]
    assert got == [[0.5, 0.0], [1.5, 0.0], [2.5, 0.0]]


def test_split_is_repeatable_and_near_80_20(spark, sf01):
    a = flowers.split_train_test(spark, sf01).repartition(7)
    b = flowers.split_train_test(spark, sf01).repartition(3)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("part") == "test").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.22


def test_violation_hours(spark):
    from quarry.operators.tickets import violation_hour
    # Time texts made up for the test, malformed ones included.
    cases = [("1200A", 0), ("1259P", 12), ("0108P", 13), ("1145P", 23), ("1275P", None), ("08:5A", None),
             ("0000A", None), ("0930X", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want int")
    for r in df.select(violation_hour(F.col("t")).alias("h"), "want").collect():
        assert r.h == r.want


def test_unreadable_dates_are_reported(spark, sf01, scratch):
    counted = tickets.ticket_daily_counts_by_precinct(spark, sf01, f"{scratch}/days").agg(F.sum("tickets")).first()[0]
    unreadable = spark.read.parquet(f"{scratch}/days/report").first()[0]
    assert unreadable > 0
    assert counted + unreadable == spark.read.parquet(f"{sf01}/parking_tickets.parquet").count()
