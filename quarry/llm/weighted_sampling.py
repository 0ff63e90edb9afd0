"""Document fingerprints by consistent weighted sampling.

For each of many samples, every weighted term draws gamma variates that depend on
the term alone, and the term with the smallest resulting value is kept.  Two
documents keep the same term and level with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of
the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow, text_blocks

#: Rows of each table of variates.  A term picks a row in each of three tables, so equal triples are rare.
_ROWS = 4096
#: Terms whose values are held at once, and words whose digests are remembered.
_TERMS, _WORDS = 4096, 1 << 20


class _WordDigests(dict):
    def __missing__(self, word: str) -> int:
        self[word] = digest = xxhash.xxh64_intdigest(word)
        return digest


class WeightedSampler:
    """Signatures of ``samples`` 16-bit values for sets of weighted terms."""

    def __init__(self, samples: int = 128, shingle_words: int = 5, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.samples, self.shingle_words = samples, shingle_words
        self._rate = draw.gamma(2, 1, (_ROWS, samples)).astype(np.float32)
        self._log_level = np.log(draw.gamma(2, 1, (_ROWS, samples))).astype(np.float32)
        self._shift = draw.random((_ROWS, samples), np.float32)
        self._mix = draw.integers(1, 1 << 63, shingle_words, np.uint64) | np.uint64(1)
        self._digests = _WordDigests()

    def signature(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The signature of distinct 64-bit ``terms`` with positive ``weights``; zeros without terms."""
        least = np.full(self.samples, np.inf, np.float32)
        kept = np.zeros(self.samples, np.uint64)
        for at in range(0, len(terms), _TERMS):
            own, weight = terms[at:at + _TERMS], weights[at:at + _TERMS]
            bits = own.astype(np.int64)
            rate = self._rate[bits & _ROWS - 1]
            shift = self._shift[bits >> 12 & _ROWS - 1]
            level = np.zeros(1, np.float32)
            if (weight != 1).any():
                level = np.floor(np.log(weight).astype(np.float32)[:, None] / rate + shift)
            values = self._log_level[bits >> 24 & _ROWS - 1] - rate * (level - shift + 1)
            first = values.argmin(0)
            lowest = values[first, np.arange(self.samples)]
            levels = level[first, np.arange(self.samples)] if level.ndim == 2 else level
            better = lowest < least
            least[better] = lowest[better]
            mixed = own[first] + levels.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            kept[better] = mixed[better]
        return (kept * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(48)).astype(np.uint16)

    def terms(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Digests of the word shingles of a lower-cased text and how often each occurs."""
        words = text.lower().split()
        if len(self._digests) > _WORDS:
            self._digests.clear()
        digests = np.fromiter(map(self._digests.__getitem__, words), np.uint64, len(words))
        size = min(self.shingle_words, len(words))
        count = len(words) - size + 1 if words else 0
        shingles = np.zeros(count, np.uint64)
        for k in range(size):
            shingles += digests[k:k + count] * self._mix[k]
        shingles ^= shingles >> np.uint64(29)
        return np.unique(shingles * np.uint64(0xBF58476D1CE4E5B9), return_counts=True)

    def fingerprint(self, text: str) -> np.ndarray:
        """The signature of a text's word shingles, weighted by their counts."""
        return self.signature(*self.terms(text))


def _range_of(value: Column, starts: list[int], width: int = 128) -> Column:
    """How many of the sorted ``starts`` are at or below ``value``, looked up in two steps."""
    if not starts:
        return F.lit(0)

    def longs(values: list[int]) -> str:
        return ",".join(map(str, values))

    parts = F.split(F.lit(";".join(longs(starts[k:k + width]) for k in range(0, len(starts), width))), ";")
    coarse = F.split(F.lit(longs(starts[::width])), ",").cast("array<bigint>")
    before = F.size(F.filter(coarse, lambda s: s <= value))
    fine = F.split(F.element_at(parts, F.greatest(before, F.lit(1))), ",").cast("array<bigint>")
    return F.when(before == 0, 0).otherwise((before - 1) * width + F.size(F.filter(fine, lambda s: s <= value)))


def with_next_row(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows (``key``, ``text``) dealt by key into sorted ranges, each closed by the first row of the next one.

    The closing row has ``closes`` set; after the last range comes the first.  Each
    text is shuffled once.
    """
    bounds = docs.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    number = _range_of(F.col("key"), sorted(set(bounds)))
    firsts = {r["range"]: r["first"] for r in docs.select("key", number.alias("range")).groupBy("range").agg(
        F.min("key").alias("first")).collect()}
    order = sorted(firsts)
    before = dict(zip(order, [order[-1:], *([k] for k in order)]))
    size = max(order, default=0) + 1

    def lookup(values: dict, place: str) -> Column:
        listed = ",".join(str(values.get(k, 0)) for k in range(size))
        return F.element_at(F.split(F.lit(listed), ",").cast("array<bigint>"), F.col(place) + 1)

    here = F.struct(F.col("number").cast("long").alias("range"), F.lit(False).alias("closes"))
    there = F.struct(lookup({k: v[0] for k, v in before.items()}, "number").alias("range"), F.lit(True).alias("closes"))
    numbered = docs.withColumn("number", number)
    places = F.when(F.col("key") == lookup(firsts, "number"), F.array(here, there)).otherwise(F.array(here))
    return numbered.select("key", "text", F.inline(places)).repartition("range").sortWithinPartitions(
        "range", "closes", "key", F.xxhash64("text"))


def compare_with_edits(spark: SparkSession, docs: DataFrame, samples: int = 128, shingle_words: int = 5, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited text that ends like the next one begins.

    In the edited text the last half (rounded down) of the code points is replaced by
    the first as many of the next row's text in ascending ``key``, an integer; after the last row
    comes the first.  Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``: the share of equal
    samples with the edited and with the next text.  NULL counts as empty; texts
    without words are alike.  Repeated rows follow each other.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last = WeightedSampler(samples, shingle_words), None
        for block in text_blocks(batches, "text"):
            rows = []
            for where, closes, own, value in zip(*(block.column(c).to_pylist() for c in ("range", "closes", "key", "text"))):
                if closes and (last is None or last[0] != where):
                    continue
                print_ = sampler.fingerprint(value)
                if last is not None and last[0] == where:
                    _, before, old, old_print = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + value[:half]
                    edited_print = sampler.fingerprint(edited)
                    rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_print.astype(">u2").tobytes().hex(),
                                 edited_print.astype(">u2").tobytes().hex(), float((old_print == edited_print).mean()),
                                 float((old_print == print_).mean())))
                last = None if closes else (where, own, value, print_)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    source = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_arrow(with_next_row(source, ranges), run, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("key", key)
