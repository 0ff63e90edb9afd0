"""Arrow batches cut into blocks of bounded size, and words numbered once per block."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarry.session import ship_package

BLOCK_BYTES = 8 << 20
#: Spark's limit for the bytes of an Arrow batch.  By rows alone, 10,000 long texts would make one batch.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_arrow(df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand in the workers, in batches of about 4 MB unless the session has a limit of its own."""
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_BATCH_LIMIT, BLOCK_BYTES // 2)
    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, text: str, wanted: Callable[[list[str | None]], Iterable[bool]]) -> DataFrame:
    """The rows of ``df``, all columns as they are, whose ``text`` is wanted."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            yield block.filter(pa.array(list(map(bool, wanted(block.column(text).to_pylist()))), pa.bool_()))

    return map_arrow(df, run, df.schema)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in blocks of about ``limit`` bytes of ``column``.

    Small batches are joined and large ones cut, so the words of a block are
    numbered together while a worker holds one block at a time.  A longer text
    is a block of its own.
    """
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for stop, length in enumerate(lengths):
            if size and size + length > limit:
                held.append(batch.slice(start, stop - start))
                yield _joined(held)
                held, size, start = [], 0, stop
            size += int(length)
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0] if len(batches) > 1 else batches[0]


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """The runs of equal ``key`` in sorted rows, each as one table, across batch borders."""
    held, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            if held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield current, pa.Table.from_batches(held)


class WordNumbers:
    """Numbers distinct words from 0 in the order in which they first appear."""

    def __init__(self) -> None:
        self._numbers: defaultdict = defaultdict(count().__next__)

    def __len__(self) -> int:
        return len(self._numbers)

    def of(self, words: list) -> np.ndarray:
        """The number of every word."""
        return np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))

    def words(self, start: int = 0) -> list:
        """The distinct words from number ``start`` on."""
        return list(self._numbers)[start:]


def number_texts(texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray, list]:
    """Word numbers of all texts in a row, the offset at which each text starts, and the distinct words."""
    numbers = WordNumbers()
    coded = [numbers.of(words) for words in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in coded], dtype=np.int64)])
    return np.concatenate([np.empty(0, np.int64), *coded]), offsets, numbers.words()


def gather(starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Positions of the elements of the picked segments, one segment after the other."""
    sizes = lengths[picks]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts[picks] - (ends - sizes), sizes) + np.arange(total)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, 0 for empty segments."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


class WordIds:
    """Token ids of numbered words, encoded once and kept from block to block.

    ``encode`` gives the ids of a list of words in a row, where each word's ids start,
    and how many there are.  Beyond ``limit`` words the store keeps only those that
    came more than once since it was last cleared out.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], limit: int = 500_000) -> None:
        self._encode, self._limit = encode, limit
        self.empty()

    def empty(self) -> None:
        """Forgets all words."""
        self._numbers, self._ids = WordNumbers(), np.empty(0, "<u4")
        self._starts, self._lengths, self._times = (np.empty(0, np.int64) for _ in range(3))

    def _clear_out(self) -> None:
        kept = np.flatnonzero(self._times > 1)
        if len(kept) > self._limit:
            self.empty()
            return
        words = self._numbers.words()
        self._numbers = WordNumbers()
        self._numbers.of([words[k] for k in kept])
        self._ids = self._ids[gather(self._starts, self._lengths, kept)]
        self._lengths = self._lengths[kept]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._times = np.zeros(len(kept), np.int64)

    def _codes(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """The numbers of each text's words, all of which are encoded from then on."""
        if len(self._numbers) > self._limit:
            self._clear_out()
        known = len(self._numbers)
        coded = [self._numbers.of(words) for words in texts]
        ids, starts, lengths = self._encode(self._numbers.words(known))
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])
        times = np.bincount(np.concatenate([np.empty(0, np.int64), *coded]), minlength=len(self._numbers))
        times[:known] += self._times
        self._times = times
        return coded

    def of(self, texts: Iterable[list[str]]) -> Iterator[np.ndarray]:
        """The ids of each text, given as its words."""
        for codes in self._codes(texts):
            yield self._ids[gather(self._starts, self._lengths, codes)]

    def places(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the store, and where those of each of ``words`` start and how many there are."""
        codes, = self._codes([words])
        return self._ids, self._starts[codes], self._lengths[codes]
