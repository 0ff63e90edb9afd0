"""Exact centroid clustering over vectors stored as codes into dictionaries of subvectors.

The components of a block of vectors are cut into runs, and each run is encoded,
without loss, as codes into a dictionary of its distinct subvectors.  A round
computes the distance of every distinct subvector to every centroid once; a
vector's distance is the sum of those that its codes name.  The sums that move the
centroids come from counts of the codes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow
from quarry.session import new_work_path

#: Vectors that share dictionaries.
BLOCK_ROWS = 32_768
#: Vectors whose distances are summed at a time.
_STEP = 4096


def encode_subvectors(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Dictionaries of distinct subvectors and each vector's codes into them, one pair per run of components.

    Runs start as single components.  Neighbours of equal length join while their
    joint dictionary holds at most a quarter as many entries as there are vectors,
    so repeated vectors end in few, long runs.
    """
    entries, codes = [], []
    for column in vectors.T:
        distinct, code = np.unique(column, return_inverse=True)
        entries.append(distinct[:, None])
        codes.append(code)
    joined = True
    while joined:
        joined, new_entries, new_codes, at = False, [], [], 0
        while at < len(entries):
            if at + 1 < len(entries) and entries[at].shape[1] == entries[at + 1].shape[1]:
                pair, code = np.unique(codes[at] * len(entries[at + 1]) + codes[at + 1], return_inverse=True)
                if 4 * len(pair) <= len(vectors):
                    left, right = np.divmod(pair, len(entries[at + 1]))
                    new_entries.append(np.hstack([entries[at][left], entries[at + 1][right]]))
                    new_codes.append(code)
                    joined, at = True, at + 2
                    continue
            new_entries.append(entries[at])
            new_codes.append(codes[at])
            at += 1
        entries, codes = new_entries, new_codes
    return entries, codes


def nearest_centroids(entries: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, and its squared distance."""
    edges = np.cumsum([0, *(e.shape[1] for e in entries)])
    tables = [((e[:, None, :] - centroids[None, :, a:b]) ** 2).sum(2) for e, a, b in zip(entries, edges, edges[1:])]
    rows = len(codes[0])
    cluster, distance = np.empty(rows, np.int64), np.empty(rows, np.int64)
    for at in range(0, rows, _STEP):
        part = slice(at, at + _STEP)
        total = sum(table[code[part]] for table, code in zip(tables, codes))
        cluster[part] = total.argmin(1)
        distance[part] = total.min(1)
    return cluster, distance


def cluster_sums(entries: list[np.ndarray], codes: list[np.ndarray], cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster its number of vectors and the sums of their components."""
    sums = [np.bincount(cluster, minlength=clusters)[:, None]]
    for entry, code in zip(entries, codes):
        counts = np.bincount(cluster * len(entry) + code, minlength=clusters * len(entry)).reshape(clusters, -1)
        sums.append(counts @ entry)
    return np.hstack(sums)


def _store_blocks(vectors: DataFrame, width: int, path: str) -> None:
    """Writes one row per block: ``ids``, and per run of components its ``codes`` and flat ``entries``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield stored(held)
                held, rows = [], 0
        if rows:
            yield stored(held)

    def stored(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        flat = pa.concat_arrays(table.column("v").chunks).flatten().to_numpy()
        entries, codes = encode_subvectors(flat.reshape(-1, width))
        return pa.RecordBatch.from_arrays(
            [pa.array([table.column("id").to_numpy()], pa.list_(pa.int64())),
             pa.array([[c.astype(np.int32) for c in codes]], pa.list_(pa.list_(pa.int32()))),
             pa.array([[e.ravel() for e in entries]], pa.list_(pa.list_(pa.int64())))], ["ids", "codes", "entries"])

    map_arrow(vectors, run, "ids array<long>, codes array<array<int>>, entries array<array<long>>").write.parquet(path)


def _read_block(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    codes = [c.values.to_numpy() for c in batch.column("codes")[row]]
    entries = [e.values.to_numpy().reshape(c.max() + 1, -1) for e, c in zip(batch.column("entries")[row], codes)]
    return batch.column("ids")[row].values.to_numpy(), entries, codes


def cluster_vectors(spark: SparkSession, table: DataFrame, first: Column, clusters: int = 8, rounds: int = 10, width: int = 64,
                    scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Clusters vectors of ``width`` components around ``clusters`` centroids, in whole numbers throughout.

    Components x become floor(``scale`` * x).  The vectors with the smallest values
    of ``first`` are the first centroids, in that order; ties go to the smaller key,
    then to the smaller vector.  Each round assigns all vectors to the nearest
    centroid, ties to the smaller number, and moves each centroid to the floor of
    its vectors' mean; one without vectors stays.  A last assignment follows.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.
    Vectors that are NULL, of another length, or hold NULL or a value that is not
    finite are left out; repeated rows each count.  Fewer vectors than ``clusters``
    give as many centroids as there are; none give no rows.  Keys are integers,
    other columns are ignored, and distances must fit into 64 bits.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    vectors = table.select(table[key].cast("long").alias("id"), table[vector].alias("v"), first.alias("first")).where(
        (F.size("v") == width) & F.coalesce(usable, F.lit(False))).select(
        "id", "first", F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    start = vectors.orderBy("first", "id", "v").limit(clusters).collect()
    if not start:
        return spark.createDataFrame([], f"`{key}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r["v"] for r in start], np.int64)
    path = new_work_path(spark, "subvectors")
    _store_blocks(vectors.select("id", "v"), width, path)
    blocks = spark.read.parquet(path)

    def sums_near(centroids: np.ndarray) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)
            for batch in batches:
                for row in range(batch.num_rows):
                    _, entries, codes = _read_block(batch, row)
                    total += cluster_sums(entries, codes, nearest_centroids(entries, codes, centroids)[0], len(centroids))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.int64()))],
                                             ["cluster", "sums"])

        parts = map_arrow(blocks.select("codes", "entries", "ids"), run, "cluster int, sums array<long>")
        return parts.select("cluster", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place").agg(
            F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))

    for _ in range(rounds):
        sums = {(r["cluster"], r["place"]): int(r["value"]) for r in sums_near(centroids).collect()}  # clusters x (width + 1) numbers
        centroids = np.array([[sums[k, j + 1] // sums[k, 0] for j in range(width)] if sums[k, 0] else own.tolist()
                              for k, own in enumerate(centroids)], np.int64)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, entries, codes = _read_block(batch, row)
                cluster, distance = nearest_centroids(entries, codes, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    assigned_path = new_work_path(spark, "clusters")
    map_arrow(blocks, assign, "id long, cluster int, distance long").write.parquet(assigned_path)
    assigned = spark.read.parquet(assigned_path)
    inertia = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    figures = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), own.tolist()) for k, own in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(figures), "cluster").select(  # one row per cluster
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
