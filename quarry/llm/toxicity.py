"""Toxicity scores from a weighted finite-state grammar over the clauses of a text.

Words are read as symbols: insult, threat, target, negation, report.  Small
transducers rewrite what an insult means after a negation or in reported speech
and weigh insults and threats that have a target.  Their composition reads each
clause once; the summed clause weights give the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import keep_rows, map_arrow, number_texts, text_blocks
from quarry.session import new_work_path

#: Words of the grammar besides the learned insults, in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy beat töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your he she they du dich sie ihr tu toi vous il elle tú te usted ella",
    "negation": "not never no nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: Ordinary words after which a negation no longer applies.
REACH = 3
STEMS = range(3, 8)
#: A word with a doubtful stem is an insult where another such word is at most this many words away.
NEAR = 25
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words, with the apostrophe before them, and clause ends; a point or colon before a digit is part of a number.
_PARTS = re.compile(r"(['’]?)([^\W\d_]+)|[.!?;:]+(?!\d)")
#: Most words that texts are searched for.  Far more take longer to search for than the texts take to read.
SEARCHED = 1000
#: The start of a text or a sign after which a word may begin: any but these letters.
_BEFORE_WORD = "(?:^|[^a-zß-öø-ɏα-ωа-я])"


@dataclass
class Transducer:
    """Arcs from (state, symbol) to (state, symbol written, weight); other symbols pass unchanged."""

    arcs: dict[tuple, tuple] = field(default_factory=dict)
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 0.0))

    def weigh(self, symbols: Iterable[str]) -> float:
        """Total weight of the path that ``symbols`` take."""
        state, total = self.start, 0.0
        for symbol in symbols:
            state, _, weight = self.step(state, symbol)
            total += weight
        return total


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One transducer that reads what ``first`` reads and writes what ``second`` writes."""
    start = (first.start, second.start)
    arcs, waiting = {}, [start]
    seen = {start}
    while waiting:
        a, b = state = waiting.pop()
        for symbol in symbols:
            next_a, middle, one = first.step(a, symbol)
            next_b, written, two = second.step(b, middle)
            arcs[state, symbol] = (next_a, next_b), written, one + two
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                waiting.append((next_a, next_b))
    return Transducer(arcs, start)


def clause_grammar() -> Transducer:
    """Negation, reported speech, targets, threats and insults, composed in this order."""
    negation = Transducer({
        (0, "negation"): (1, "negation", 0.0), (1, "gap"): (0, "gap", 0.0),
        (1, "insult"): (0, "doubtful", 0.0), (1, "threat"): (0, "gap", 0.0)})
    report = Transducer({
        (0, "report"): (1, "report", 0.0), (1, "insult"): (1, "doubtful", 0.0), (1, "threat"): (1, "gap", 0.0),
        (0, "insult"): (2, "insult", 0.0), (2, "report"): (1, "report", -0.5)})
    target = Transducer({
        (0, "target"): (1, "target", 0.0), (1, "insult"): (1, "insult", 0.5), (1, "gap"): (0, "gap", 0.0)})
    threat = Transducer({(0, "threat"): (1, "threat", 0.0), (1, "target"): (0, "target", 0.25), (1, "gap"): (0, "gap", 0.0)})
    insult = Transducer({(0, "insult"): (0, "insult", 1.0), (0, "doubtful"): (0, "doubtful", 0.5)})
    symbols = (*WORDS, "insult", "gap", "doubtful")
    return reduce(lambda a, b: compose(a, b, symbols), (negation, report, target, threat, insult))


@dataclass
class ToxicityModel:
    """Learned insults (words, and stems that many words share) and a logistic scale for clause weights.

    Words with one of the ``doubtful`` stems also stand in harmless texts, but there they stand alone.
    """

    words: frozenset = frozenset()
    stems: frozenset = frozenset()
    doubtful: frozenset = frozenset()
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self) -> None:
        self._grammar = clause_grammar()
        self._symbols = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self._begins = {stem[:STEMS[0]] for stem in (*self.stems, *self.doubtful)}
        serious = {*self.words, *self.stems, *self.doubtful, *WORDS["threat"].split()}
        self._search = _BEFORE_WORD + f"(?:{'|'.join(map(re.escape, sorted(serious)))})" if len(serious) <= SEARCHED else ""

    def _to_read(self, texts: list[str | None]) -> np.ndarray:
        """Places of the texts with a word that begins like an insult or a threat; the others weigh nothing."""
        lowered = pa.array([(t or "").lower() for t in texts], pa.string())
        return np.flatnonzero(pc.match_substring_regex(lowered, self._search))

    def _symbol(self, word: str) -> str | None:
        if word in self.words:
            return "insult"
        if word[:STEMS[0]] in self._begins:  # few words get here
            if any(word[:n] in self.stems for n in STEMS):
                return "insult"
            if any(word[:n] in self.doubtful for n in STEMS):
                return "suspect"
        return self._symbols.get(word)

    def _read(self, piece: str) -> tuple[int, tuple]:
        """How many words a piece without white space counts as, and its symbols and clause ends (None) with their places.

        What follows an apostrophe belongs to the word before it; signs alone count as one word.
        """
        words, marks = 0, []
        for joined, word in _PARTS.findall(piece):
            if word:
                words += not (joined and words)
            symbol = self._symbol(word) if word else None
            if symbol or not word:
                marks.append((max(words, 1), symbol))
        return max(words, 1), tuple(marks)

    def weights(self, texts: list[str | None]) -> np.ndarray:
        """Summed clause weights of each text."""
        rows = self._to_read(texts)
        codes, offsets, pieces = number_texts((texts[row] or "").lower().split() for row in rows)
        read = [self._read(p) for p in pieces]
        sizes = np.fromiter((size for size, _ in read), np.int64, len(read))
        speaks = np.fromiter((bool(marks) for _, marks in read), bool, len(read))
        matters = np.fromiter((any(s in ("insult", "threat", "suspect") for _, s in marks) for _, marks in read), bool, len(read))
        out = np.zeros(len(texts))
        for row, start, stop in zip(rows, offsets, offsets[1:]):
            own = codes[start:stop]
            if matters[own].any():
                before, spoken = np.cumsum(sizes[own]) - sizes[own], speaks[own]
                marks = ((first + place, symbol) for first, code in zip(before[spoken].tolist(), own[spoken].tolist())
                         for place, symbol in read[code][1])
                out[row] = sum(map(self._grammar.weigh, self._clauses(self._settled(marks))))
        return out

    @staticmethod
    def _settled(marks: Iterable[tuple[int, str | None]]) -> Iterator[tuple[int, str | None]]:
        """The marks with suspects near another one as insults, and without the others."""
        marks = list(marks)
        places = [place for place, symbol in marks if symbol == "suspect"]
        near = {place for pair in zip(places, places[1:]) if pair[1] - pair[0] <= NEAR for place in pair}
        for place, symbol in marks:
            if symbol != "suspect":
                yield place, symbol
            elif place in near:
                yield place, "insult"

    @staticmethod
    def _clauses(marks: Iterable[tuple[int, str | None]]) -> Iterator[list[str]]:
        clause, last = [], 0
        for place, symbol in marks:
            if symbol:
                if place - last > REACH:
                    clause.append("gap")
                clause.append(symbol)
            else:
                yield clause
                clause = []
            last = place
        yield clause

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability (0 to 1) that each text is toxic."""
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(self.weights(texts)))))


def _terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


def _text_terms(text: str) -> set[str]:
    """The words of a text and their stems."""
    return {t for w in set(_LETTERS.findall(text.lower())) for t in _terms(w)}


def _fit_scale(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a ridge logistic regression on log weights, both labels counting alike."""
    x = np.stack([np.log1p(weights), np.ones(len(weights))], 1)
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (balance * (p - toxic)) / len(x) + 1e-3 * beta
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 rows_per_label: int = 3000, least_share: float = 0.004, least_ratio: float = 25.0) -> ToxicityModel:
    """Learns insults and the scale from about ``rows_per_label`` rows of each label (0 and 1).

    A word, or a stem of 3 to 7 letters, is an insult if it stands in at least
    ``least_share`` of the toxic texts and ``least_ratio`` times as often as in the
    others.  Toxic texts count only as often as the term has different neighbours, so
    the words of a text with many copies do not become insults.
    A stem must also be half as frequent again as any one word with it.  Stems that
    reach a third of the ratio are doubtful, and so is every word with one.  Without toxic
    rows nothing is an insult, and every text gets a low score.
    """
    spark = docs.sparkSession
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, rows_per_label / max(sizes.get(1, 0), 1)).otherwise(rows_per_label / max(sizes.get(0, 0), 1))
    texts = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text")).where("text is not null")
    path = new_work_path(spark, "labelled-texts")
    texts.join(F.broadcast(known.where(draw < share)), "key").select("text", "toxic").write.parquet(path)
    sample = spark.read.parquet(path)
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return ToxicityModel()

    def toxic_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = Counter()
        for batch in batches:
            for value in batch.column("text").to_pylist():
                times.update(_text_terms(value))
        yield pa.RecordBatch.from_arrays([pa.array(list(times), pa.string()), pa.array(list(times.values()), pa.int64())],
                                         ["term", "times"])

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = set()
        for batch in batches:
            for value in batch.column("text").to_pylist():
                words = _LETTERS.findall(value.lower())
                pairs.update((t, a, b) for w, a, b in set(zip(words, ["", *words], [*words[1:], ""]))
                             for t in _terms(w) if t in frequent)
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in range(3)], ["term", "a", "b"])

    least = max(6.0, least_share * counts[1])
    toxic = sample.where("toxic = 1").select("text")
    frequent = {r["term"]: r["times"] for r in map_arrow(toxic, toxic_terms, "term string, times long").groupBy("term").agg(
        F.sum("times").alias("times")).where(F.col("times") >= least).collect()}
    contexts = map_arrow(toxic, neighbours, "term string, a string, b string").groupBy("term").agg(
        F.least(F.count_distinct("a"), F.count_distinct("b")).alias("near")).where(F.col("near") >= least)
    candidates = {r["term"]: min(r["near"], frequent[r["term"]]) for r in contexts.collect()}

    def clean_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = Counter()
        for batch in batches:
            for value in batch.column("text").to_pylist():
                times.update(_text_terms(value) & candidates.keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(times), pa.string()), pa.array(list(times.values()), pa.int64())],
                                         ["term", "times"])

    clean = {r["term"]: r["n"] for r in map_arrow(sample.where("toxic = 0").select("text"), clean_terms, "term string, times long")
             .groupBy("term").agg(F.sum("times").alias("n")).collect()}
    ratio = {t: n / counts[1] / (clean.get(t, 0) + 0.5) * counts[0] for t, n in candidates.items()}
    single: dict = {}
    for word, times in candidates.items():
        for stem in _terms(word)[1:] if not word.endswith("*") else ():
            single[stem] = max(times, single.get(stem, 0))
    shared = {t[:-1]: ratio[t] for t, n in candidates.items() if t.endswith("*") and n >= 1.5 * single.get(t, 0)}
    doubtful = frozenset(t for t, r in shared.items() if least_ratio / 3 <= r < least_ratio)
    sure = {t for t, r in ratio.items() if r >= least_ratio and not any(t[:k] in doubtful for k in STEMS)}
    model = ToxicityModel(frozenset(t for t in sure if not t.endswith("*")), frozenset(t for t in shared if t + "*" in sure), doubtful)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array(model.weights(block.column("text").to_pylist()))],
                                             ["toxic", "weight"])

    weighed = map_arrow(sample.select("toxic", "text"), weigh, "toxic int, weight double").toPandas()
    slope, offset = _fit_scale(weighed["weight"].to_numpy(), weighed["toxic"].to_numpy() == 1)
    return ToxicityModel(model.words, model.stems, doubtful, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row's whole text; NULL scores like an empty text.

    Repeated rows each give a row, and other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(model.scores(block.column("text").to_pylist()))],
                                             ["key", "score"])

    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_arrow(source, run, f"key {kind}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``; NULL and empty texts stay."""
    return keep_rows(docs, text, lambda texts: model.scores(texts) < threshold)
