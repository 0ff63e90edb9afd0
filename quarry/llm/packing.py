"""Documents packed into token sequences of one length by the sum-of-squares rule."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.blocks import WordIds, gather, map_arrow, text_blocks
from quarry.llm.pair_index_bpe import PairIndexEncoder
from quarry.session import new_work_path

#: Pieces that one task packs together.  Each such group leaves one part-filled sequence or so.
GROUP_PIECES = 16_384
#: What the word vocabulary sets apart from the letters around it: contractions, single digits and runs of other signs.
_SIGNS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+"
#: Signs beyond the Latin letters, and the one Latin letter that has two signs in lower case.
_FOREIGN = re.compile("[İɐ-\U0010ffff]")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class SpacedTextEncoder:
    """The ids that the ``tokenizers`` library gives with a lower-casing vocabulary that drops white space.

    No token crosses white space, so each distinct word of a block of texts is
    cut once, and each distinct part of words is encoded once.  Words with
    signs beyond the Latin letters, and texts with special tokens or separator
    signs, go to the library itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._encoder = PairIndexEncoder(tokenizer_json)
        self._store = WordIds(self._encode_parts)

    def forget_words(self) -> None:
        """Frees the words encoded so far, for a worker that may stay idle from now on."""
        self._store.empty()

    def _encode_in_library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._library.encode(t, add_special_tokens=False).ids, "<u4") for t in texts]

    def encode_texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for an empty text or NULL."""
        special = [*self._encoder.added, *_SEPARATORS]
        whole = [bool(t) and any(s in t for s in special) for t in texts]
        split = pc.utf8_split_whitespace(pa.array(["" if w else t or "" for t, w in zip(texts, whole)], pa.string()))
        offsets, words = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        ids, starts, lengths = self._encode_words(words.dictionary)
        word_of = words.indices.to_numpy()
        for text, as_one, start, stop in zip(texts, whole, offsets[:-1], offsets[1:]):
            yield self._encode_in_library([text])[0] if as_one else ids[gather(starts, lengths, word_of[start:stop])]

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start and how many there are."""
        spaced = pc.replace_substring_regex(pc.utf8_lower(words), _SIGNS, r" \0 ")
        split = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, _FOREIGN.pattern), words, spaced), " ")
        parts = split.flatten().dictionary_encode()
        part_of = parts.indices.to_numpy()
        ids, starts, lengths = self._store.places(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.concatenate([[0], np.cumsum(lengths[part_of])])[split.offsets.to_numpy()]
        return ids[gather(starts, lengths, part_of)], ends[:-1], np.diff(ends)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        foreign = [k for k, part in enumerate(parts) if not part.isascii() and _FOREIGN.search(part)]
        others = set(foreign)
        ids, starts, lengths = self._encoder.encode_words([b"" if k in others else p.encode() for k, p in enumerate(parts)])
        ids = ids.astype("<u4")
        if foreign:
            extra = self._encode_in_library([parts[k] for k in foreign])
            lengths[foreign] = [len(x) for x in extra]
            starts[foreign] = len(ids) + np.cumsum(lengths[foreign]) - lengths[foreign]
            ids = np.concatenate([ids, *extra])
        return ids, starts, lengths


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> SpacedTextEncoder:
    """One encoder for all tasks of a worker, so that its tables are built and held once."""
    return SpacedTextEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut only where longer than ``capacity``.

    Returns per piece ``key``, ``piece`` (from 0), ``start``, ``length``, its ``ids``
    and ``ids_crc32``, the checksum of the ids as 32-bit numbers.  An empty text or
    NULL is one piece that holds the closing id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, about 2 MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closing = _worker_encoder(spec.value), np.array([end_id], "<u4")
        for block in text_blocks(batches, "text"):
            rows, start, length, held = [], [], [], []
            for row, ids in enumerate(encoder.encode_texts(block.column("text").to_pylist())):
                held += ids, closing
                for at in range(0, len(ids) + 1, capacity):
                    rows.append(row)
                    start.append(at)
                    length.append(min(capacity, len(ids) + 1 - at))
            start, ends, held = np.array(start, np.int64), np.cumsum([0, *length]), np.concatenate(held)
            sums = [zlib.crc32(held[a:b]) for a, b in zip(ends, ends[1:])]
            pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(held.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(pa.array(rows, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                 pa.array(start), pa.array(length, pa.int64()), pieces, pa.array(sums, pa.int64())],
                ["key", "piece", "start", "length", "ids", "ids_crc32"])
        encoder.forget_words()

    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long"
    return map_arrow(source, run, schema).withColumnRenamed("key", key)


class SumOfSquaresPacker:
    """Places pieces one by one so that open sequences spread evenly over their residual gaps.

    Of the open sequences with room, it takes the gap for which the sum of the
    squared counts of open sequences per gap becomes smallest; the smaller gap
    wins ties.  A new sequence is opened only when nothing has room.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of a piece and its offset there."""
        counts, gap = self._counts, self.capacity
        if length < self.capacity:
            old, new = counts[length:-1], counts[:-1 - length]
            change = np.where(old > 0, new - old, np.iinfo(np.int64).max)
            if old[0]:
                change[0] = -old[0]  # a filled sequence is no longer open
            best = int(change.argmin())
            if old[best]:
                gap = best + length
        if gap == self.capacity:
            sequence, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence = self._open[gap].pop()
            counts[gap] -= 1
        left = gap - length
        if left:
            counts[left] += 1
            self._open.setdefault(left, []).append(sequence)
        return sequence, self.capacity - gap


def pack_lengths(lengths: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` for rows with a distinct number ``row`` and a ``length`` of 1 to ``capacity``.

    Rows are dealt at random into groups of about ``group_pieces``, and each
    group is packed by one task from the longest piece to the shortest.  A task
    keeps a count per gap and the numbers of its open sequences.
    """
    groups = -(-max(lengths.count(), 1) // group_pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, packer = None, None
        for batch in batches:
            placed = []
            for own, length in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if own != group:
                    group, packer = own, SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(length)
                placed.append((own << 32 | sequence, offset))
            placed = np.array(placed, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(placed[:, 0]), pa.array(placed[:, 1])],
                                             ["row", "sequence_id", "offset"])

    dealt = lengths.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    dealt = dealt.repartition("group").sortWithinPartitions("group", F.desc("length"), "row")
    return map_arrow(dealt, run, "row long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs documents into as few sequences of ``capacity`` tokens as the rule finds.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``: a
    sequence is the ``ids`` of its pieces in the order of their offsets.
    Texts that are empty or NULL take one place, repeated rows are packed each,
    other columns are ignored, and no documents give no rows.  The pieces are
    written to the work folder once, so the texts are encoded once.  Only their
    lengths are sorted and packed; the places then join the stored ids.  Without
    the column ``ids``, only the pieces' other columns are read again and joined.
    """
    path, places_path = new_work_path(spark, "token-pieces"), new_work_path(spark, "token-places")
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, key, text)
    names = pieces.columns
    pieces.toDF(*(f"own_{n}" for n in names)).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)  # the row numbers are fixed from here on
    pack_lengths(stored.select("row", F.col("own_length").alias("length")), capacity).write.parquet(places_path)
    return stored.join(spark.read.parquet(places_path), "row").select(
        *(F.col(f"own_{n}").alias(n) for n in names), "sequence_id", "offset")
