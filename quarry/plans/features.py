"""Feature preparation: label indexing, imputing, assembling, polynomial terms, scaling, splits.

The fitted stages are Spark ML estimators (``StringIndexer``, ``Imputer``,
``VectorAssembler``) so a pipeline can be saved and reused by a stream.
Where a job only needs the transformed values, the same arithmetic is
written as column expressions, which stay inside code generation.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_index_table(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with frequency and index, most frequent first.

    Ties go to the smaller string (code-point order), as ``StringIndexer``
    orders them.  The window runs over the aggregated distinct values only.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("frequency"))
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), F.col(column).cast("string").asc()))
    return counts.select(column, (rank - 1).cast("double").alias("label_index"), "frequency")


def category_indexer(columns: list[str], handle_invalid: str = "skip", suffix: str = "_index") -> StringIndexer:
    """One indexer for several columns: most frequent first, ties by text, NULL/unseen rows skipped."""
    return StringIndexer(inputCols=columns, outputCols=[c + suffix for c in columns],
                         handleInvalid=handle_invalid, stringOrderType="frequencyDesc")


def mean_imputer(columns: list[str]) -> Imputer:
    """Fill NULL and NaN with the mean of the fitted rows; output keeps the input type."""
    return Imputer(inputCols=columns, outputCols=columns, strategy="mean")


def complete_condition(columns: list[str], allow_nan: bool = True) -> Column:
    """True when every column is non-NULL (and, unless allowed, not NaN)."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() if allow_nan else (F.col(c).isNotNull() & ~F.isnan(F.col(c)))
        cond = ok if cond is None else (cond & ok)
    return cond


def complete_rows(df: DataFrame, columns: list[str], allow_nan: bool = True) -> DataFrame:
    """Rows with every column non-NULL (and, unless allowed, not NaN)."""
    return df.where(complete_condition(columns, allow_nan))


def assemble_array(columns: list[str]) -> Column:
    """The columns packed in order into one array<double>."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def monomial_exponents(n_inputs: int, degree: int) -> list[tuple[int, ...]]:
    """Exponent tuples (a1..an) with 1 <= sum <= degree, ordered by (an, ..., a1) ascending.

    This is the order of Spark ML's ``PolynomialExpansion``.
    """
    combos = [e for e in itertools.product(range(degree + 1), repeat=n_inputs) if 1 <= sum(e) <= degree]
    return sorted(combos, key=lambda e: tuple(reversed(e)))


def monomial_factors(exponents: tuple[int, ...], names: list[str]) -> list[str]:
    """Factor names of one monomial, in input order with repeats, e.g. (2, 1) -> [x1, x1, x2]."""
    return [name for name, a in zip(names, exponents) for _ in range(a)]


def polynomial_terms(columns: list[str], degree: int) -> Column:
    """All monomials of the columns up to ``degree`` without the constant, as array<double>."""
    terms = []
    for e in monomial_exponents(len(columns), degree):
        factors = [F.col(c).cast("double") for c in monomial_factors(e, columns)]
        product = factors[0]
        for f in factors[1:]:
            product = product * f
        terms.append(product)
    return F.array(*terms)


def sample_stddevs(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Sample standard deviation (divisor n - 1) per column: one small aggregate row."""
    row = df.agg(*[F.stddev_samp(F.col(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def scaled_array(columns: list[str], stddevs: dict[str, float]) -> Column:
    """Each column divided by its deviation, without centring; a zero deviation scales to 0."""
    parts = []
    for c in columns:
        s = stddevs[c]
        parts.append(F.lit(0.0) if not s else F.col(c).cast("double") / F.lit(float(s)))
    return F.array(*parts)


def hash_bucket(key: Column, seed: int, buckets: int = 100) -> Column:
    """A repeatable bucket in [0, buckets) from the key and a seed, independent of partitioning.

    The bucket is the first 32 bits of md5("<seed>:<key>") modulo ``buckets``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def train_test_part(key: Column, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' or 'test' by hash bucket: about ``train_percent`` percent train."""
    return F.when(hash_bucket(key, seed) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column, seed: int = 42, folds: int = 3) -> Column:
    """A repeatable fold number in [0, folds) from the key and a seed."""
    digest = F.md5(F.concat(F.lit(f"fold:{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(folds)).cast("int")


def staged_feature_estimator(numeric: list[str], categorical: str, features_col: str = "features") -> Pipeline:
    """Mean imputer on ``numeric``, an indexer on ``categorical`` (skip), then an assembler."""
    index_col = categorical + "_index"
    return Pipeline(stages=[
        mean_imputer(numeric),
        StringIndexer(inputCol=categorical, outputCol=index_col, handleInvalid="skip"),
        VectorAssembler(inputCols=[*numeric, index_col], outputCol=features_col),
    ])


def features_as_array(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Replace a vector column by a plain array<double>."""
    return df.withColumn(features_col, vector_to_array(F.col(features_col)))
