"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products of integer vectors.  Anchors and candidates meet in
tiles, and each tile is one exact product by Strassen's recursion.  What a tile
finds goes into bounded heaps, one per anchor for its positives and one per
positive for its window of negatives.  Heaps of different tasks merge into the
same result, because each holds the best entries of the rows it has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow, sorted_groups
from quarry.session import new_work_path

#: Anchors and candidates that one task compares at a time, and the size of a tile within them.
ANCHOR_ROWS, CANDIDATE_ROWS = 4096, 16_384
TILE_ANCHORS, TILE_CANDIDATES = 1024, 4096
#: Below this many rows, columns or components a tile is multiplied directly.
_LEAF = 16
#: Tasks of one exchange; more pairs of blocks than this share tasks.
_MOST_TASKS = 20_000
_NONE = -np.iinfo(np.int64).max


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = _LEAF) -> np.ndarray:
    """The product of two int64 matrices by seven half-size products instead of eight.

    Odd sides are filled up with zeros.  Integer additions wrap around, so the
    result is exact whenever the true product fits into 64 bits.
    """
    (rows, inner), cols = a.shape, b.shape[1]
    if min(rows, inner, cols) <= leaf:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, cols % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = strassen(a11 + a22, b11 + b22, leaf)
    low_left, top_right = strassen(a21 + a22, b11, leaf), strassen(a11, b12 - b22, leaf)
    low_right, top_left = strassen(a22, b21 - b11, leaf), strassen(a11 + a12, b22, leaf)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + low_right - top_left + strassen(a12 - a22, b21 + b22, leaf)
    out[:r, c:] = top_right + top_left
    out[r:, :c] = low_left + low_right
    out[r:, c:] = both - low_left + top_right + strassen(a21 - a11, b11 + b12, leaf)
    return out[:rows, :cols]


class BestEntries:
    """Bounded heaps, one per slot: the highest scores with their ids, equal scores to the smaller id."""

    def __init__(self, slots: int, size: int) -> None:
        self.scores = np.full((slots, size), _NONE)
        self.ids = np.full((slots, size), np.iinfo(np.int64).max)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in entries of any slots; another heap merges by adding its ``entries``."""
        touched, place = np.unique(slots, return_inverse=True)
        size = self.scores.shape[1]
        place = np.concatenate([np.repeat(np.arange(len(touched)), size), place])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, place))
        first = np.searchsorted(place[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(size)]
        self.scores[touched], self.ids[touched] = scores[best], ids[best]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, score and id of every entry."""
        slots, places = np.nonzero(self.scores != _NONE)
        return slots, self.scores[slots, places], self.ids[slots, places]


def _scan(scores: np.ndarray, heaps: BestEntries, slots: np.ndarray, lowest: np.ndarray, highest: np.ndarray, ids: np.ndarray,
          barred: np.ndarray) -> None:
    """Adds a tile's scores from ``lowest`` to ``highest`` (per row) to the rows' slots, but for ``barred`` pairs.

    The part looked at doubles each time, so few entries pass that later ones push out.
    """
    at = 0
    while at < len(ids):
        part = slice(at, at + max(64, at))
        seen = scores[:, part]
        wanted = (seen >= np.maximum(lowest, heaps.scores[slots, -1])[:, None]) & (seen <= highest[:, None]) & ~barred[:, part]
        rows, cols = np.nonzero(wanted)
        if len(rows):
            heaps.add(slots[rows], seen[rows, cols], ids[part][cols])
        at = part.stop


def _integers(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as one int64 matrix, shorter rows filled up with zeros."""
    lists = pa.concat_arrays(column.chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tiles(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    for a in range(0, len(anchors), TILE_ANCHORS):
        for c in range(0, len(candidates), TILE_CANDIDATES):
            rows, cols = slice(a, a + TILE_ANCHORS), slice(c, c + TILE_CANDIDATES)
            yield rows, cols, strassen(anchors[rows], candidates[cols].T)


def mine_hard_negatives(spark: SparkSession, table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For each row where ``is_anchor`` holds and each of its positives, the best negatives within a window.

    Components x become floor(``scale`` * x).  An anchor's positives are the
    ``positives`` highest-scoring other rows of its label.  The negatives of a
    positive are the ``negatives`` highest-scoring rows of other labels whose score
    is from ``window[0]`` to ``window[1]`` percent of the positive's.  Equal scores
    go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if their label or
    vector is NULL, or the vector holds NULL or a value that is not finite.  Shorter
    vectors count as filled up with zeros, an empty one scores 0.  Repeated rows
    are rows of their own: each is an anchor, and a positive of the others.  Anchors
    without positives, and positives without negatives, give no rows.  Keys are
    integers, other columns are ignored, and scores must fit into 64 bits.
    """
    path = new_work_path(spark, "labelled-vectors")
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    table.select(table[key].cast("long").alias("id"), table[vector].alias("v"), table[label].cast("string").alias("label"),
                 F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(
        F.col("label").isNotNull() & F.col("v").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), "id", "label", "anchor", whole.alias("v")).write.parquet(path)
    rows = spark.read.parquet(path)  # the row numbers are fixed from here on
    count, asked, width = rows.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks, splits = -(-max(asked, 1) // ANCHOR_ROWS), -(-max(count, 1) // CANDIDATE_ROWS)
    tasks = min(blocks * splits, _MOST_TASKS)

    def in_blocks(anchors: DataFrame, run, schema: str) -> DataFrame:
        """``run`` on every block of anchors beside every block of candidates."""
        own, other = F.pmod(F.xxhash64("row"), F.lit(blocks)), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(splits))
        asks = anchors.withColumn("pair", F.explode(F.sequence(own * splits, own * splits + splits - 1)))
        others = rows.drop("anchor").withColumn("pair", F.explode(F.sequence(other, (blocks - 1) * splits + other, F.lit(splits).cast("long"))))
        met = asks.withColumn("asks", F.lit(True)).unionByName(others.withColumn("asks", F.lit(False)), allowMissingColumns=True)
        dealt = met.repartitionById(tasks, F.pmod("pair", F.lit(tasks)).cast("int")).sortWithinPartitions("pair")
        return map_arrow(dealt, run, schema)

    def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Anchors and candidates of each pair of blocks, both in order of their labels' codes."""
        for _, group in sorted_groups(batches, "pair"):
            codes = pa.concat_arrays(group.column("label").chunks).dictionary_encode().indices.to_numpy()
            asks = group.column("asks").to_numpy()
            order = np.argsort(codes, kind="stable")
            a, c = order[asks[order]], order[~asks[order]]
            if len(a) and len(c):
                vectors, ids, row = _integers(group.column("v"), width), group.column("id").to_numpy(), group.column("row").to_numpy()
                yield group.take(a), codes[a], row[a], vectors[a], codes[c], row[c], ids[c], vectors[c]

    def find_positives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, labels, anchors, own, codes, others, ids, vectors in blocks_of(batches):
            heaps = BestEntries(len(anchors), positives)
            anything = np.full(len(anchors), -_NONE)
            for code in np.unique(labels):
                a, c = slice(*np.searchsorted(labels, [code, code + 1])), slice(*np.searchsorted(codes, [code, code + 1]))
                for rows_, cols, scores in _tiles(own[a], vectors[c]):
                    slots = np.arange(len(anchors))[a][rows_]
                    _scan(scores, heaps, slots, -anything[slots], anything[slots], ids[c][cols],
                          anchors[slots][:, None] == others[c][cols])
            slots, scores, found = heaps.entries()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors[slots], found, scores)], ["row", "id", "score"])

    def find_negatives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, labels, anchors, own, codes, _, ids, vectors in blocks_of(batches):
            counts = np.diff(pa.concat_arrays(group.column("positive_scores").chunks).offsets.to_numpy())
            aims = _integers(group.column("positive_scores"), positives)
            lowest, highest = -(-aims * window[0] // 100), aims * window[1] // 100
            lowest[np.arange(positives) >= counts[:, None]] = -_NONE  # no such positive
            heaps = BestEntries(len(anchors) * positives, negatives)
            for rows_, cols, scores in _tiles(own, vectors):
                at = np.arange(len(anchors))[rows_]
                same = labels[at][:, None] == codes[cols]
                for place in range(positives):
                    _scan(scores, heaps, at * positives + place, lowest[at, place], highest[at, place], ids[cols], same)
            slots, scores, found = heaps.entries()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchors[slots // positives], (slots % positives).astype(np.int32), found, scores)], ["row", "place", "id", "score"])

    def best(found: DataFrame, per: list[str], most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)

    anchors = rows.where("anchor").drop("anchor")
    ranked = best(in_blocks(anchors, find_positives, "row long, id long, score long"), ["row"], positives)
    kept = ranked.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("p"))  # ``positives`` at most
    kept_path = new_work_path(spark, "positives")
    anchors.join(kept, "row").select("row", "id", "label", "v", F.col("p.id").alias("positive_ids"),
                                     F.col("p.score").alias("positive_scores")).write.parquet(kept_path)
    aimed = spark.read.parquet(kept_path)
    found = in_blocks(aimed.drop("positive_ids"), find_negatives, "row long, place int, id long, score long")
    names = aimed.select("row", F.col("id").alias("anchor_id"), "positive_ids", "positive_scores")
    return best(found, ["row", "place"], negatives).join(names, "row").select(
        "anchor_id", F.get("positive_ids", F.col("place")).alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.get("positive_scores", F.col("place")).alias("positive_score"), F.col("score").alias("negative_score"))
