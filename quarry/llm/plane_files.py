"""Token ids in binary files: blocks of ids cut into byte planes, each plane compressed.

A file holds chunks, then an index, then a trailer.  A chunk is a block of
``CHUNK_IDS`` 32-bit ids (the last one may be shorter), stored as four planes: the
lowest byte of every id, then the next, and so on.  High bytes are mostly alike,
so their planes shrink to almost nothing.  The index is compressed too.  It lists,
as 64-bit numbers, how many chunks and documents there are, the compressed size of
every plane, and key and length of every document.  The trailer is 24 bytes, big end
first: the magic number, the size of the index, and the number of ids.  A line feed
ends the file.  Chunk c holds the ids from c * ``CHUNK_IDS`` on, so a reader can fetch
any of them with the index alone.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.blocks import WordIds, map_arrow, text_blocks
from quarry.llm.pair_index_bpe import WIDE_SPACE, byte_alphabet

CHUNK_IDS = 1 << 16
#: A file is closed at the end of the document that takes it past so many ids.
FILE_IDS = 1 << 23
#: Up to so many files their places are broadcast, about 100 bytes each.
_FEW_FILES = 100_000
MAGIC = int.from_bytes(b"planes01", "big")
_TRAILER = struct.Struct(">qqq")
#: Words that the library encodes as one text, and texts that it encodes at once.
_JOINED_WORDS, _TEXTS = 64, 256


def compress_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of up to ``CHUNK_IDS`` ids, compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(plane.tobytes(), 3) for plane in planes]


def restore_planes(planes: list[bytes]) -> np.ndarray:
    """The ids whose planes ``compress_planes`` gave."""
    own = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(own, 1)).view("<u4").ravel()


class PlaneFile:
    """Collects the documents of one file; only the ids of the open chunk are held uncompressed."""

    def __init__(self) -> None:
        self.ids, self._open, self._held = 0, 0, []
        self._chunks, self._sizes, self._documents = [], [], []

    def add(self, key: int, ids: np.ndarray) -> None:
        self._documents += key, len(ids)
        self.ids += len(ids)
        self._held.append(ids)
        self._open += len(ids)
        if self._open >= CHUNK_IDS:
            self._close_chunks(whole=True)

    def _close_chunks(self, whole: bool) -> None:
        ids = np.concatenate(self._held)
        end = len(ids) // CHUNK_IDS * CHUNK_IDS if whole else len(ids)
        for at in range(0, end, CHUNK_IDS):
            planes = compress_planes(ids[at:min(at + CHUNK_IDS, end)])
            self._chunks += planes
            self._sizes += map(len, planes)
        self._held, self._open = [ids[end:]], len(ids) - end

    def content(self) -> bytes:
        """The whole file but for the last line feed."""
        if self._open:
            self._close_chunks(whole=False)
        numbers = np.array([len(self._sizes) // 4, len(self._documents) // 2, *self._sizes, *self._documents], "<i8")
        index = zstandard.compress(numbers.tobytes())
        return b"".join([*self._chunks, index, _TRAILER.pack(MAGIC, len(index), self.ids)])


def documents_of(content: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """Key, start in the file and ids of every document of a file, chunk by chunk."""
    content = memoryview(content)[:-1]
    magic, size, _ = _TRAILER.unpack(content[-_TRAILER.size:])
    if magic != MAGIC:
        raise ValueError("not a file of token planes")
    numbers = np.frombuffer(zstandard.decompress(content[-_TRAILER.size - size:-_TRAILER.size]), "<i8")
    chunks = int(numbers[0])
    edges = np.cumsum([0, *numbers[2:2 + 4 * chunks]]).reshape(-1)
    held, chunk, start = np.empty(0, "<u4"), 0, 0
    for key, length in numbers[2 + 4 * chunks:].reshape(-1, 2).tolist():
        parts, missing = [held], length - len(held)
        while missing > 0:
            parts.append(restore_planes([content[edges[p]:edges[p + 1]] for p in range(4 * chunk, 4 * chunk + 4)]))
            missing -= len(parts[-1])
            chunk += 1
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield key, start, held[:length]
        held, start = held[length:], start + length


class StoredWordTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library that encodes each distinct word once.

    With these vocabularies a single space between two other signs always begins a
    token.  So texts are cut at such spaces, and the library gets the distinct words
    many at a time, joined by spaces.  Texts with wider white space or with special
    tokens go to it whole.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        space = next(sign for sign, byte in byte_alphabet().items() if byte == ord(" "))
        vocabulary = self._library.get_vocab()
        self._begins_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._begins_word[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self._store = WordIds(self._encode_distinct)

    def _pieces(self, text: str) -> list[str]:
        """The words of a text, each without the space before it; a piece that stands behind no space has one added."""
        if WIDE_SPACE.search(text) or any(token in text for token in self._special):
            return [" " + text]
        first, *others = text.split(" ")
        return [" " + first, *others]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        ids, lengths = [np.empty(0, "<u4")], []
        for at in range(0, len(texts), _TEXTS):  # the library's own results take far more memory than the ids
            found = [e.ids for e in self._library.encode_batch_fast(texts[at:at + _TEXTS], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_distinct(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joined = np.fromiter((bool(p) and not (p[0].isspace() or p[-1].isspace()) for p in pieces), bool, len(pieces))
        words = [pieces[k] for k in np.flatnonzero(joined)]
        ids, _ = self._encode([" " + " ".join(words[at:at + _JOINED_WORDS]) for at in range(0, len(words), _JOINED_WORDS)])
        begins = np.flatnonzero(self._begins_word[ids])
        if len(begins) != len(words):  # a vocabulary that marks spaces in another way
            joined[:], ids, begins = False, ids[:0], begins[:0]
        others = [pieces[k] for k in np.flatnonzero(~joined)]
        more, sizes = self._encode([p[1:] if p.startswith(" ") else " " + p for p in others])
        starts, lengths = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        starts[joined], lengths[joined] = begins, np.diff(begins, append=len(ids))
        starts[~joined], lengths[~joined] = len(ids) + np.cumsum(sizes) - sizes, sizes
        return np.concatenate([ids, more]), starts, lengths

    def encode_texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for an empty text or NULL."""
        return self._store.of(self._pieces(text) if text else [] for text in texts)


@lru_cache(maxsize=1)
def _worker_tokenizer(spec: str) -> StoredWordTokenizer:
    """One tokenizer for all tasks of a worker, so that words stay encoded."""
    return StoredWordTokenizer(spec)


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, key: str = "doc_id",
                      text: str = "text", file_ids: int = FILE_IDS) -> None:
    """Writes the ids of all texts, each closed by ``end_id``, to files under ``path`` in ascending order of ``key``.

    A text that is NULL or empty has its closing id alone.  Repeated rows are
    written each, other columns are ignored, and keys are integers.  ``path`` must be
    new.  Spark moves finished files into place, so a task that is run again
    leaves no second copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())  # a vocabulary file, about 2 MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file, closing = _worker_tokenizer(spec.value), PlaneFile(), np.array([end_id], "<u4")
        for block in text_blocks(batches, "text"):
            for own, ids in zip(block.column("key").to_pylist(), tokenizer.encode_texts(block.column("text").to_pylist())):
                file.add(own, np.concatenate([ids, closing]))
                if file.ids >= file_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([file.content()], pa.binary())], ["content"])
                    file = PlaneFile()
        if file.ids:
            yield pa.RecordBatch.from_arrays([pa.array([file.content()], pa.binary())], ["content"])

    ordered = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text")).orderBy("key")
    # The text sink writes a string's bytes as they are, one file per row here.
    map_arrow(ordered, run, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of files that ``write_token_files`` wrote.

    Returns ``key``, ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids``, as 32-bit numbers, little end first.  No files give no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    # Part and file numbers follow the order of the keys.
    numbers = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", g).cast("long") for g in (1, 2)]
    own_ids = F.conv(F.hex(F.substring("content", -9, 8)), 16, 10).cast("long")
    totals = files.select("path", *(n.alias(f"n{k}") for k, n in enumerate(numbers)), own_ids.alias("own"))
    # One row per file, so the window over all of them is short.
    before = F.sum("own").over(Window.orderBy("n0", "n1").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    if len(files.inputFiles()) <= _FEW_FILES:
        starts = F.broadcast(starts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, content in zip(batch.column("before").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for own, start, ids in documents_of(content.as_buffer()):
                    rows.append((own, before + start, len(ids), ids.tobytes()))
                    size += len(ids)
                    if size >= 1 << 20:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    def packed(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "start", "n_tokens", "ids"])

    placed = files.join(starts, "path").select("before", "content")
    return map_arrow(placed, run, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
