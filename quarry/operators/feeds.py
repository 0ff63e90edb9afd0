"""Several feeds of the same rows merged into one table that knows where each row came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_feeds(feeds: dict[str, DataFrame], columns: list[str], merged: DataFrame | None = None) -> DataFrame:
    """One row per distinct set of ``columns``, NULLs being equal, with ``in_<feed>`` for every feed.

    ``merged`` is an earlier result; its rows keep their marks, and new feeds add
    theirs.  Loading a feed twice, or feeds in another order, therefore changes
    nothing.  Repeats are merged within each task before the rows are exchanged.
    """
    marks = [f"in_{name}" for name in feeds]
    marks += [c for c in (merged.columns if merged is not None else []) if c not in (*columns, *marks)]
    loads = [rows.select(*columns, *(F.lit(mark == f"in_{name}").alias(mark) for mark in marks)) for name, rows in feeds.items()]
    if merged is not None:
        known = [F.col(m) if m in merged.columns else F.lit(False).alias(m) for m in marks]
        loads.append(merged.select(*columns, *known))
    return reduce(DataFrame.unionByName, loads).groupBy(*columns).agg(*(F.max(m).alias(m) for m in marks))
