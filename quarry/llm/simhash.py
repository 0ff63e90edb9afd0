"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

Fingerprints with the same population count in each of their four 16-bit parts
form a tile.  Two fingerprints differ in at least as many bits as their
population counts differ, summed over the parts, so only tiles within the
radius of each other are compared: by exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow, sorted_groups, text_blocks
from quarry.llm.components import connected_components, spanning_links
from quarry.session import new_work_path

PARTS = 4
#: Rows and columns of the comparison table held at once.
_ROWS, _COLUMNS = 256, 8192


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space.  A bit is set
    if it is set in over half of the shingles' XXH64 digests.  A text with fewer
    words is one shingle; a text without words, and NULL, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    digests = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        part = np.unpackbits(digests[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the signed 64-bit ``print`` of every row's whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            prints = [fingerprint(t.as_py(), shingle_words) for t in block.column("text")]
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             ["key", "print"])

    source = docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text"))
    return map_arrow(source, run, f"key {source.schema['key'].dataType.simpleString()}, print long")


def _tile_steps(radius: int) -> list[int]:
    """Half of the steps between tiles within the radius, as differences of tile numbers, and 0."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius]
    return [sum(x << 8 * (PARTS - 1 - k) for k, x in enumerate(s)) for s in steps if s >= (0,) * PARTS]


def _links_in_tile(own: np.ndarray, visitors: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a tile's prints with each other and with those of near tiles, thinned to a forest."""
    found = [(np.empty(0, np.int64),) * 2]
    probes = np.concatenate([own, visitors])
    for column in range(0, len(own), _COLUMNS):
        against = own[column:column + _COLUMNS]
        near = []
        for row in range(0, len(probes), _ROWS):
            block = probes[row:row + _ROWS]
            i, j = np.nonzero(np.bitwise_count(block[:, None] ^ against[None, :]) <= radius)
            apart = block[i] != against[j]
            if apart.any():
                near.append(spanning_links(block[i[apart]], against[j[apart]]))
        if near:
            found.append(spanning_links(*(np.concatenate(x) for x in zip(*near))))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join distinct ``print`` values at ``radius`` differing bits or fewer.

    Every link is found; those that others imply are left out, so a dense group
    gives about as many links as it has members.  A print is sent to its own tile
    and to half of the near tiles.  One task holds the prints of one tile, at most
    about one in 700 of all distinct ones when they are spread like hashes.
    """
    mask = (1 << 64 // PARTS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(mask))).cast("long") for k in range(PARTS)]
    tile = sum((F.shiftleft(c + 64, 8 * (PARTS - 1 - k)) for k, c in enumerate(counts)), F.lit(0).cast("long"))
    dealt = prints.select("print", tile.alias("own")).select(
        "print", "own", F.explode(F.lit(_tile_steps(radius))).alias("step")).select(
        (F.col("own") + F.col("step")).alias("tile"), (F.col("step") != 0).alias("visits"), "print")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "tile"):
            visits = rows.column("visits").to_numpy()
            if not visits.all():
                values = rows.column("print").to_numpy()
                a, b = _links_in_tile(values[~visits], values[visits], radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return map_arrow(dealt.repartition("tile").sortWithinPartitions("tile"), run, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The group of every document whose fingerprints link at ``radius`` differing bits or fewer.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``:
    the smallest key that links reach, its own included.  Equal fingerprints are
    compared once, however many documents share them.  Texts without words have
    fingerprint 0 and link like others.  Repeated rows each give a row, and other
    columns are ignored.
    """
    path = new_work_path(spark, "fingerprints")
    fingerprints(docs, shingle_words, key, text).write.parquet(path)
    documents = spark.read.parquet(path)
    firsts = documents.groupBy("print").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(firsts.select("print"), radius))
    joined = firsts.join(roots, firsts["print"] == roots["vertex"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    component = joined.join(groups, "root").select("print", "component_id")
    return documents.join(component, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 2, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest key stays.

    Keys are taken to be unique; rows without a key stay.
    """
    groups = near_duplicates(spark, docs, shingle_words, radius, key, text)
    return docs.join(groups.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(docs.columns)
