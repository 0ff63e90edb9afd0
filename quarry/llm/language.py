"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import keep_rows, map_arrow, number_texts, segment_sums, text_blocks

#: Longest character n-gram that an unseen word is looked up by.
LONGEST = 5
#: Runs of letters and of signs such as fractions and Roman numerals, which regular expressions do not tell from letters.
_RUNS = re.compile(r"[^\W\d_]+")
_NUMERALS = re.compile("[%s]+" % "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha()))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_words(text: str) -> list[str]:
    """The words of a text: its runs of letters, without digits, numerals or other signs."""
    if text.isalpha():
        return [text]
    runs = _RUNS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return [word for run in runs for word in _NUMERALS.split(run) if word]


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key for each word."""
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words)).view(np.int64)


def gram_keys(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams of ``length`` letters inside the words, and the word that each is from."""
    signs = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    count = max(0, len(signs) - length + 1)
    keys = np.zeros(count, np.uint64)
    for k in range(length):
        keys = (keys + signs[k:k + count] + np.uint64(1)) * _MIX
    inside = owner[:count] == owner[length - 1:length - 1 + count]
    return keys[inside].view(np.int64), owner[:count][inside]


@dataclass
class LanguageModel:
    """Log frequencies per language of words (level 0) and of n-grams (levels 1 to ``LONGEST``)."""

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]

    def _known(self, level: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = self.keys[level]
        if not len(own):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        return own[at] == keys, at

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word per language; unseen words take the mean of their longest known n-grams."""
        scores = np.zeros((len(words), len(self.languages)))
        known, at = self._known(0, word_keys(words))
        scores[known] = self.scores[0][at[known]]
        open_words = np.flatnonzero(~known)
        for level in range(LONGEST, 0, -1):
            if not len(open_words):
                break
            keys, owner = gram_keys([words[k] for k in open_words], level)
            known, at = self._known(level, keys)
            owner = owner[known]
            counts = np.bincount(owner, minlength=len(open_words))
            hit = counts > 0
            for language in range(len(self.languages)):
                sums = np.bincount(owner, self.scores[level][at[known], language], len(open_words))
                scores[open_words[hit], language] = sums[hit] / counts[hit]
            open_words = open_words[~hit]
        return scores

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share of the likelihood; ``und`` and 0 without a letter."""
        codes, offsets, pieces = number_texts((t or "").lower().split() for t in texts)
        found = [letter_words(p) for p in pieces]
        words = self.word_scores([w for own in found for w in own]) if self.languages else np.zeros((sum(map(len, found)), 0))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        scores = segment_sums(words, np.concatenate([[0], np.cumsum(sizes)]))
        out = []
        for start, stop in zip(offsets, offsets[1:]):
            own = codes[start:stop]
            count, total = sizes[own].sum(), scores[own].sum(0)
            if not count or not self.languages:
                out.append(("und", 0.0))
                continue
            likelihood = np.exp((total - total.max()) / count * min(count, 10))
            best = int(total.argmax())
            out.append((self.languages[best], float(likelihood[best] / likelihood.sum())))
        return out


def fit_languages(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text",
                  rows_per_language: int = 1500, least_count: int = 3) -> LanguageModel:
    """Counts words and n-grams in about ``rows_per_language`` labelled rows of each language.

    Rows are drawn by a hash of their key.  Words and n-grams seen fewer than
    ``least_count`` times are left to shorter n-grams.  Rows without a language or
    text teach nothing; without any labelled row the model knows no language.
    """
    labelled = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"),
                           docs[language].cast("string").alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [np.empty(0, np.int64)] * (LONGEST + 1), [np.empty((0, 0))] * (LONGEST + 1))
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts, own = block.column("text").to_pylist(), np.array(block.column("lang").to_pylist(), object)
            for name in set(own):
                codes, _, words = number_texts(letter_words(texts[k].lower()) for k in np.flatnonzero(own == name))
                times = np.bincount(codes, minlength=len(words))
                for level in range(LONGEST + 1):
                    keys, owner = gram_keys(words, level) if level else (word_keys(words), np.arange(len(words)))
                    distinct, place = np.unique(keys, return_inverse=True)
                    sums = np.bincount(place, times[owner], len(distinct)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(distinct), pa.string()), pa.array(np.full(len(distinct), level, np.int32)),
                         pa.array(distinct), pa.array(sums)], ["lang", "level", "key", "times"])

    drawn = labelled.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text")
    counts = map_arrow(drawn, count, "lang string, level int, key long, times long").groupBy("level", "key").agg(
        *(F.sum(F.when(F.col("lang") == name, F.col("times")).otherwise(0)).alias(f"n{k}") for k, name in enumerate(languages)))
    total = sum(F.col(f"n{k}") for k in range(len(languages)))
    table = counts.where(total >= least_count).toPandas().sort_values(["level", "key"])
    keys, scores = [], []
    for level in range(LONGEST + 1):
        own = table[table["level"] == level]
        times = own[[f"n{k}" for k in range(len(languages))]].to_numpy(float) + 0.1
        keys.append(own["key"].to_numpy(np.int64))
        scores.append(np.log(times / np.maximum(times.sum(0), 1e-9)))
    return LanguageModel(languages, keys, scores)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row's whole text.

    NULL and texts without a letter are ``und`` with score 0.  Equal scores go to the
    language first in the alphabet.  Repeated rows each give a row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the labelled rows it was fitted on

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = sent.value.predict(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["key", "lang_pred", "score"])

    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_arrow(source, run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text has a language; NULL and texts without a letter go.

    A model that knows no language keeps every text with a letter.
    """
    if not model.languages:
        return keep_rows(docs, text, lambda texts: (any(map(str.isalpha, t or "")) for t in texts))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text, lambda texts: (found[0] != "und" for found in sent.value.predict(texts)))
