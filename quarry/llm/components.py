"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_path


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same components: from each other vertex to its component's smallest."""
    vertices, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(vertices))
    while True:
        least = np.minimum(label[a], label[b])
        changed = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(changed, end, least)
        changed = changed[changed]
        if np.array_equal(changed, label):
            break
        label = changed
    others = label != np.arange(len(vertices))
    return vertices[others], vertices[label[others]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex of each linked vertex's component, as columns ``vertex`` and ``root``.

    ``links`` has two columns of one ordered type, ``a`` and ``b``.  Each pass ties
    larger neighbours, then smaller ones, to the smallest neighbour, until every
    vertex hangs on its root.  A pass is written to the work folder, so a lost
    executor never costs more than the current pass.
    """
    spark = links.sparkSession

    def smallest(pairs: DataFrame, keep: str) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return pairs.where(keep).join(least, "u").select("u", "v", "m")

    def saved(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_path(spark, "component-links")
        pairs.where("u > v").distinct().write.parquet(path)
        table = spark.read.parquet(path)
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    pairs, state = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = pairs.union(pairs.select("v", "u"))
        large = smallest(both, "v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u").select("u", F.col("m").alias("v")))
        small = large.where("u > v").distinct()
        tied = smallest(small, "v < u")
        after = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(tied.select("u", F.col("m").alias("v")))
        pairs, now = saved(after)
        if now == state:
            return pairs.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
        state = now
