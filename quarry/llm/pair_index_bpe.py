"""Byte-pair encoding with an index from each pair to all its positions in a block of texts.

The distinct words of a block lie side by side in one symbol array.  For every
merge the index lists the positions where its pair stands.  Merges are applied
in ascending rank, each to all of its positions at once; the pairs that a merge
creates are added to the lists of their own, always higher, ranks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.blocks import WordIds, WordNumbers, gather, map_arrow, text_blocks

#: Contractions, then runs of letters, digits or other signs with at most one space before, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space beside other white space.
WIDE_SPACE = re.compile(r" (?:\s|(?<=\s ))")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself if visible, else a sign from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairIndexEncoder:
    """Encodes and decodes with a byte-level vocabulary file of the ``tokenizers`` library.

    A vocabulary may mark the last byte of each word with a suffix.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        alphabet = byte_alphabet()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.tokens = {i: bytes(alphabet[c] for c in (t.removesuffix(suffix) if suffix else t))
                       for t, i in vocab.items() if t not in self.added}
        self.tokens |= {i: t.encode() for t, i in self.added.items()}
        self.byte_ids, self.last_byte_ids = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for sign, byte in alphabet.items():
            self.byte_ids[byte], self.last_byte_ids[byte] = vocab[sign], vocab[sign + suffix]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.made = np.array([vocab[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs], np.int64)
        size = max(self.tokens) + 1
        rank_of = np.full(size, -1)
        rank_of[self.made] = np.arange(len(pairs))
        later = np.arange(len(pairs)) > np.maximum(rank_of[self.left], rank_of[self.right])
        if len(np.unique(self.made)) < len(pairs) or not later.all():
            raise ValueError("the vocabulary's merges must each make a new token out of earlier ones")
        self._by_left = self._partners(self.left, self.right, size)
        self._by_right = self._partners(self.right, self.left, size)
        self._words = regex.compile(WORD_PATTERN)
        self._store = WordIds(self._encode_distinct)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")

    @staticmethod
    def _partners(own: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, the sorted tokens it merges with and the ranks of those merges."""
        order = np.lexsort((other, own))
        return np.searchsorted(own[order], np.arange(size + 1)), other[order], order

    def _ranks(self, partners: tuple, token: int, others: np.ndarray) -> np.ndarray:
        """Rank of merging ``token`` with each of ``others``, -1 where there is no such merge."""
        starts, tokens, ranks = partners
        first, last = starts[token], starts[token + 1]
        if first == last:
            return np.full(len(others), -1)
        at = np.minimum(np.searchsorted(tokens[first:last], others), last - first - 1) + first
        return np.where(tokens[at] == others, ranks[at], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start and how many there are."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        symbols = np.frombuffer(b"".join(words), np.uint8)
        token, last = self.byte_ids[symbols], ends[lengths > 0] - 1
        token[last] = self.last_byte_ids[symbols[last]]
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[last] = -1
        before[(ends - lengths)[lengths > 0]] = -1
        index: list[list | None] = [None] * len(self.made)

        def add(ranks: np.ndarray, places: np.ndarray) -> None:
            known = ranks >= 0
            ranks, places = ranks[known], places[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if index[rank] is None:
                    index[rank] = []
                index[rank].append(places[a:b])

        places = np.flatnonzero(after >= 0)
        places = places[np.argsort(symbols[places], kind="stable")]
        edges = np.cumsum(np.bincount(symbols[places], minlength=256))[:-1]
        for value, own in zip(self.byte_ids, np.split(places, edges)):
            add(self._ranks(self._by_left, value, token[own + 1]), own)
        for rank in range(len(index)):
            if index[rank] is None:
                continue
            at = np.concatenate(index[rank])
            index[rank] = None
            follower = after[at]
            standing = (token[at] == self.left[rank]) & (follower >= 0) & (token[follower] == self.right[rank])
            at, follower = at[standing], follower[standing]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                at, follower = self._without_overlaps(at, follower)
            made = self.made[rank]
            beyond = after[follower]
            token[at], token[follower], after[at] = made, -1, beyond
            right = beyond >= 0
            before[beyond[right]] = at[right]
            left = before[at]
            left = left[left >= 0]
            add(self._ranks(self._by_right, made, token[left]), left)
            right &= token[beyond] != made  # that pair is already listed by its right half
            add(self._ranks(self._by_left, made, token[beyond[right]]), at[right])
        alive = token >= 0
        counts = np.concatenate([[0], np.cumsum(alive)])
        starts = counts[ends - lengths]
        return token[alive], starts, counts[ends] - starts

    @staticmethod
    def _without_overlaps(at: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In runs of one token, only every second pair from the left can merge."""
        order = np.argsort(at)
        at, follower = at[order], follower[order]
        fresh = np.concatenate([[True], follower[:-1] != at[1:]])
        place = np.arange(len(at))
        even = (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0
        return at[even], follower[even]

    def _pieces(self, text: str) -> list[str]:
        """The text cut where no word can cross: before single spaces between two signs.

        Texts whose spaces touch other white space, and texts with the string of a
        special token, are cut by the full patterns instead.
        """
        if self.added and self._specials.search(text):
            parts = self._specials.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._words.findall(part))]
        if WIDE_SPACE.search(text):
            return self._words.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def encode_pieces(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, where each starts and how many there are; a piece is a list of words."""
        words = WordNumbers()
        word_of = words.of([word for piece in pieces for word in piece])
        distinct = words.words()
        ids, starts, lengths = self.encode_words([b"" if w in self.added else w.encode() for w in distinct])
        special = [k for k, w in enumerate(distinct) if w in self.added]
        if special:
            starts[special] = len(ids) + np.arange(len(special))
            lengths[special] = 1
            ids = np.concatenate([ids, [self.added[distinct[k]] for k in special]])
        ids = ids[gather(starts, lengths, word_of)].astype("<u4")
        per_piece = np.concatenate([[0], np.cumsum(lengths[word_of])])
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ends = np.concatenate([[0], ends])
        return ids, per_piece[ends[:-1]], per_piece[ends[1:]] - per_piece[ends[:-1]]

    def encode_texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for an empty text or NULL."""
        return self._store.of(self._pieces(text) if text else [] for text in texts)

    def _encode_distinct(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.encode_pieces([[piece] if piece in self.added else self._words.findall(piece) for piece in pieces])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement signs."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> PairIndexEncoder:
    """One encoder for all tasks of a worker, so that its tables are built and held once."""
    return PairIndexEncoder(tokenizer_json)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                     text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Ids of every text and their digest.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids), and
    ``ids`` unless ``keep_ids`` is off.  NULL is encoded as an empty text: no ids,
    and the digest of nothing.  Repeated rows each give a row; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())  # a vocabulary file, about 2 MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(spec.value)
        for block in text_blocks(batches, "text"):
            rows = {"n": [], "a": [], "ids": []}
            for ids in encoder.encode_texts(block.column("text").to_pylist()):
                rows["n"].append(len(ids))
                rows["a"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                if keep_ids:
                    rows["ids"].append(ids.astype(np.int32))
            columns = [block.column("key"), pa.array(rows["n"], pa.int64()), pa.array(rows["a"], pa.string())]
            names = ["key", "n_tokens", "ids_sha256"]
            if keep_ids:
                columns.append(pa.array(rows["ids"], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, n_tokens long, ids_sha256 string"
    encoded = map_arrow(source, run, schema + (", ids array<int>" if keep_ids else ""))
    return encoded.withColumnRenamed("key", key)


def decode_documents(spark: SparkSession, encoded: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for in place of the ids.

    No ids give an empty text, and NULL gives NULL.  A column named like ``text`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())  # a vocabulary file, about 2 MB
    others = [name for name in encoded.columns if name.lower() not in (ids.lower(), text.lower())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(spec.value)
        for batch in batches:
            texts = [encoder.decode(own.values.to_numpy()) if own.is_valid else None for own in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(texts, pa.string())], [*others, text])

    kinds = encoded.select(*others).schema
    return map_arrow(encoded, run, kinds.add(text, "string"))
