"""Flower warehouse jobs over ``flower_specimens``: filtered counts, features and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.tables import filtered_group_count
from quarry.plans import features as feat
from quarry.plans import metrics
from quarry.sources.tables import read_table, rename_positional

# Rows of one class with wide sepals and short petals, counted per class.
FLOWER_FILTERED_COUNT_SQL = """
SELECT classn, COUNT(*) AS count
FROM flower_specimens
WHERE classn = 'Iris-amoena' AND sepal_width > 3 AND petal_length < 2
GROUP BY classn
"""


def flower_filtered_count(spark: SparkSession, tables_dir: str, flower_class: str = "Iris-amoena",
                          min_sepal_width: float = 3.0, max_petal_length: float = 2.0) -> DataFrame:
    """Count flowers of one class with sepal width above and petal length below the limits.

    All three tests are strict and exact (case and blanks in the class matter).
    """
    flowers = read_table(spark, tables_dir, "flower_specimens")
    predicate = ((F.col("classn") == F.lit(flower_class))
                 & (F.col("sepal_width") > F.lit(min_sepal_width))
                 & (F.col("petal_length") < F.lit(max_petal_length)))
    return filtered_group_count(flowers, "classn", predicate)

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

INDEX_LABELS_SQL = """
SELECT classn, CAST(row_number() OVER (ORDER BY count(*) DESC, classn) - 1 AS DOUBLE) AS label_index,
       count(*) AS frequency
FROM flower_specimens WHERE classn IS NOT NULL GROUP BY classn
"""

ASSEMBLE_FEATURES_SQL = """
SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features
FROM flower_specimens
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
"""

EXPAND_POLYNOMIAL_SQL = (
    "SELECT specimen_id, ["
    + ", ".join(" * ".join(feat.monomial_factors(e, MEASURES)) for e in feat.monomial_exponents(4, 3))
    + "] AS terms FROM flower_specimens WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL "
      "AND petal_length IS NOT NULL AND petal_width IS NOT NULL")

SCALE_FEATURES_SQL = """
WITH r AS (
  SELECT * FROM flower_specimens
  WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
    AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_width IS NOT NULL AND NOT isnan(petal_width)),
s AS (SELECT stddev_samp(sepal_length) AS s1, stddev_samp(sepal_width) AS s2,
             stddev_samp(petal_length) AS s3, stddev_samp(petal_width) AS s4 FROM r)
SELECT specimen_id,
       [CASE WHEN s1 IS NULL OR s1 = 0 THEN 0 ELSE sepal_length / s1 END,
        CASE WHEN s2 IS NULL OR s2 = 0 THEN 0 ELSE sepal_width / s2 END,
        CASE WHEN s3 IS NULL OR s3 = 0 THEN 0 ELSE petal_length / s3 END,
        CASE WHEN s4 IS NULL OR s4 = 0 THEN 0 ELSE petal_width / s4 END] AS scaled
FROM r, s
"""

SPLIT_TRAIN_TEST_SQL = """
SELECT specimen_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(specimen_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS part
FROM flower_specimens
"""

# Stand-in predictions from petal length alone, for checking the metrics.
_RULE_PREDICTIONS = """
WITH p AS (
  SELECT classn, CASE WHEN petal_length < 2.5 THEN 'Iris-amoena' WHEN petal_length < 4.9 THEN 'Iris-borealis'
                      ELSE 'Iris-cerulea' END AS predicted
  FROM flower_specimens WHERE petal_length IS NOT NULL AND classn IS NOT NULL)
"""

EVALUATE_ACCURACY_SQL = _RULE_PREDICTIONS + """
SELECT count(*) AS rows, avg(CASE WHEN predicted = classn THEN 1.0 ELSE 0.0 END) AS accuracy FROM p
"""

EVALUATE_WEIGHTED_F1_SQL = _RULE_PREDICTIONS + """,
t AS (SELECT classn AS c, count(*) AS n_true, count_if(predicted = classn) AS tp FROM p GROUP BY classn),
q AS (SELECT predicted AS c, count(*) AS n_pred FROM p GROUP BY predicted),
f AS (
  SELECT n_true, tp, CASE WHEN COALESCE(n_pred, 0) > 0 THEN tp / n_pred ELSE 0 END AS prec, tp / n_true AS rec
  FROM t LEFT JOIN q USING (c))
SELECT CAST(COALESCE(sum(n_true), 0) AS BIGINT) AS rows,
       sum(n_true * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(n_true) AS weighted_f1
FROM f
"""


def _flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flower_specimens")


def rule_prediction(petal_length: F.Column) -> F.Column:
    """A fixed stand-in classifier from petal length alone."""
    return (F.when(petal_length < 2.5, F.lit("Iris-amoena"))
            .when(petal_length < 4.9, F.lit("Iris-borealis"))
            .otherwise(F.lit("Iris-cerulea")))


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flower class with its frequency and label index, most frequent first."""
    return feat.label_index_table(_flowers(spark, tables_dir), "classn")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures of each complete specimen as one feature array (NaN kept)."""
    rows = feat.complete_rows(_flowers(spark, tables_dir), MEASURES)
    return rows.select("specimen_id", feat.assemble_array(MEASURES).alias("features"))


def expand_polynomial(spark: SparkSession, tables_dir: str, degree: int = 3) -> DataFrame:
    """All monomials of the four measures up to ``degree`` (34 terms at degree 3)."""
    rows = feat.complete_rows(_flowers(spark, tables_dir), MEASURES)
    return rows.select("specimen_id", feat.polynomial_terms(MEASURES, degree).alias("terms"))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measure divided by its sample standard deviation over complete rows, without centring."""
    rows = feat.complete_rows(_flowers(spark, tables_dir), MEASURES, allow_nan=False)
    stddevs = feat.sample_stddevs(rows, MEASURES)
    return rows.select("specimen_id", feat.scaled_array(MEASURES, stddevs).alias("scaled"))


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every specimen assigned to 'train' (about 80%) or 'test' by a seeded hash of its id."""
    return _flowers(spark, tables_dir).select("specimen_id", feat.train_test_part(F.col("specimen_id"), seed).alias("part"))


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    flowers = _flowers(spark, tables_dir).where(F.col("petal_length").isNotNull() & F.col("classn").isNotNull())
    return flowers.select("classn", rule_prediction(F.col("petal_length")).alias("predicted"))


def evaluate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the petal-length stand-in classifier over rows with a class."""
    return metrics.accuracy(_rule_scored(spark, tables_dir), "classn", "predicted")


def evaluate_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of the petal-length stand-in classifier over rows with a class."""
    return metrics.weighted_f1(_rule_scored(spark, tables_dir), "classn", "predicted")


FLOWER_CLASS_SUMMARY_SQL = """
SELECT classn, count(*) AS specimens,
       avg(sepal_length) AS mean_sepal_length, avg(sepal_width) AS mean_sepal_width,
       avg(petal_length) AS mean_petal_length, avg(petal_width) AS mean_petal_width,
       stddev_samp(petal_length) AS sd_petal_length, stddev_samp(petal_width) AS sd_petal_width
FROM flower_specimens
WHERE classn IS NOT NULL
  AND sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
  AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_width IS NOT NULL AND NOT isnan(petal_width)
GROUP BY classn
"""


def flower_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: specimens with complete measures, the mean of each measure, and petal deviations."""
    rows = feat.complete_rows(_flowers(spark, tables_dir), MEASURES, allow_nan=False) \
        .where(F.col("classn").isNotNull())
    return rows.groupBy("classn").agg(
        F.count(F.lit(1)).alias("specimens"),
        *[F.avg(m).alias(f"mean_{m}") for m in MEASURES],
        F.stddev_samp("petal_length").alias("sd_petal_length"),
        F.stddev_samp("petal_width").alias("sd_petal_width"))


#: Column names of the warehouse query, in table order.
WAREHOUSE_NAMES = ["specimen_id", "sepal_length_in_cm", "sepal_width_in_cm", "petal_length_in_cm", "petal_width_in_cm", "class"]
FLOWER_TABLE_RENAME_SQL = """
SELECT specimen_id, sepal_length AS sepal_length_in_cm, sepal_width AS sepal_width_in_cm,
       petal_length AS petal_length_in_cm, petal_width AS petal_width_in_cm, classn AS class
FROM flower_specimens
"""


def flower_table_rename(spark: SparkSession, tables_dir: str, names: list[str] = WAREHOUSE_NAMES) -> DataFrame:
    """The flower table with the column names of the warehouse query, given by position."""
    return rename_positional(read_table(spark, tables_dir, "flower_specimens"), names)
