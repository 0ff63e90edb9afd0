"""Table-shaped operators: filtered group counts and repeatable previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filtered_group_count(df: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Rows per ``key`` among rows passing ``predicate``; no match gives no rows.

    The predicate is a plain column expression, so Catalyst pushes its
    comparisons into the Parquet scan and the count runs as a partial
    aggregate before the shuffle on ``key``.  A NULL in any tested column
    makes the predicate NULL, which fails the filter.
    """
    return df.where(predicate).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def preview(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-k, not a full sort.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition
    keeps its own best ``n`` and only those reach the final merge.
    """
    return df.orderBy(*order).limit(n)
