"""Exact nearest vectors by pivot-table elimination.

Each vector is stored with its distances to a few pivots.  By the triangle
inequality these give a lower bound on the distance between a query and a
candidate, and so an upper bound on their inner product.  Candidates are
evaluated from the highest bound down until no bound can reach the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow, sorted_groups
from quarry.session import new_work_path

#: Rows of a block of queries and of candidates; one task compares one block with another at a time.
QUERY_ROWS, CANDIDATE_ROWS = 2048, 16_384
#: Candidates evaluated between two looks at the bounds.
_STEP = 256


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as one array of doubles, shorter vectors filled up with zeros."""
    out = np.zeros((len(column), width))
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, query_pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  pivots: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest inner products of each query in one block of candidates, ties to the smaller id."""
    squares, own_squares = (vectors ** 2).sum(1), (queries ** 2).sum(1)
    found = [], [], []
    for k, query in enumerate(queries):
        nearest = np.zeros(len(ids))
        for p in range(pivots.shape[1]):
            np.maximum(nearest, np.abs(pivots[:, p] - query_pivots[k, p]), out=nearest)
        bound = (squares + own_squares[k] - nearest ** 2) / 2
        bound += 1 + 1e-9 * (squares + own_squares[k])  # above any rounding of the distances
        order = np.argsort(-bound, kind="stable")
        best, chosen, at = np.empty(0), np.empty(0, np.int64), 0
        while at < len(order) and (len(best) < top or bound[order[at]] >= best[-1]):
            part = order[at:at + _STEP]
            part = part[ids[part] != query_ids[k]]
            scores = np.concatenate([best, vectors[part] @ query])
            chosen = np.concatenate([chosen, ids[part]])
            keep = np.lexsort((chosen, -scores))[:top]
            best, chosen, at = scores[keep], chosen[keep], at + _STEP
        found[0].append(np.full(len(best), query_ids[k]))
        found[1].append(chosen)
        found[2].append(best.astype(np.int64))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in found)


def nearest_by_inner_product(spark: SparkSession, table: DataFrame, is_query: Column, top: int = 5, scale: int = 256,
                             pivots: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``top`` rows with the highest inner product for each row where ``is_query`` holds, itself left out.

    Components x become floor(``scale`` * x), so scores are exact integers while
    their sums stay below 2**53.  Returns ``query_id``, ``rank`` (from 1), ``key`` and
    ``score``; equal scores go to the smaller key.  Vectors that are NULL, or hold
    NULL or a value that is not finite, take no part.  Shorter vectors count as
    filled up with zeros, so an empty one scores 0.  Keys are integers; of repeated keys no row is a
    candidate of its own key.  Queries and candidates meet block by block, so a task
    holds one block of each.
    """
    path = new_work_path(spark, "vectors")
    doubles = F.transform(F.col("v"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    table.select(table[key].cast("long").alias("id"), table[vector].alias("v"), is_query.alias("query")).where(
        F.col("v").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "id", doubles.alias("v"), F.coalesce("query", F.lit(False)).alias("query")).write.parquet(path)
    rows = spark.read.parquet(path)
    count, asked, width = rows.agg(F.count("*"), F.count_if("query"), F.max(F.size("v"))).first()
    chosen = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    anchors = np.zeros((len(chosen), width or 0))
    for row, values in enumerate(chosen):
        anchors[row, :len(values)] = values
    query_blocks, blocks = -(-max(asked, 1) // QUERY_ROWS), -(-max(count, 1) // CANDIDATE_ROWS)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(pa.chunked_array([batch.column("v")]), width)
            distances = np.sqrt(((vectors[:, None, :] - anchors[None]) ** 2).sum(2)) if len(vectors) < 64 else np.stack(
                [np.sqrt(((vectors - a) ** 2).sum(1)) for a in anchors], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(distances), pa.list_(pa.float64()))],
                                             ["id", "v", "query", "pivots"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in sorted_groups(batches, "pair"):
            asks = group.column("asks").to_numpy()
            ids, vectors = group.column("id").to_numpy(), _vectors(group.column("v"), width)
            distances = _vectors(group.column("pivots"), len(anchors))
            if asks.any() and not asks.all():
                found = best_in_block(ids[asks], vectors[asks], distances[asks], ids[~asks], vectors[~asks], distances[~asks], top)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    measured = map_arrow(rows, measure, "id long, v array<double>, query boolean, pivots array<double>")
    own, hashed = F.xxhash64("id"), F.xxhash64("id", F.lit(1))
    to_blocks = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.pmod(own, F.lit(query_blocks)) * blocks + b)
    to_queries = F.transform(F.sequence(F.lit(0), F.lit(query_blocks - 1)), lambda q: q * blocks + F.pmod(hashed, F.lit(blocks)))
    sent = F.concat(
        F.when(F.col("query"), F.transform(to_blocks, lambda p: F.struct(p.cast("long").alias("pair"), F.lit(True).alias("asks")))
               ).otherwise(F.array().cast("array<struct<pair:bigint,asks:boolean>>")),
        F.transform(to_queries, lambda p: F.struct(p.cast("long").alias("pair"), F.lit(False).alias("asks"))))
    dealt = measured.select("id", "v", "pivots", F.inline(sent)).repartition("pair").sortWithinPartitions("pair")
    found = map_arrow(dealt, search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", F.col("id").alias(key), "score")
