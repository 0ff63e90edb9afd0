"""Hard negatives, centroid clusters and token id files on small made-up rows, against brute force and round trips."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import jobs
from quarry.llm.blocks import WordIds, map_arrow
from quarry.llm.centroid_clusters import cluster_vectors, encode_subvectors
from quarry.llm.hard_negatives import BestEntries, mine_hard_negatives, strassen
from quarry.llm.plane_files import (
    PlaneFile, StoredWordTokenizer, compress_planes, documents_of, read_token_files, restore_planes, write_token_files,
)

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
# Column names that the operators use themselves.
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int, id int, `row` int, pair int, codes int, v int, cluster int, anchor int"


def vector_rows(count=300, width=6, seed=5):
    """Made-up vectors with ties, copies under one key and under others, and rows that take no part."""
    random = np.random.default_rng(seed)
    rows = [(k, (random.integers(-8, 9, width) / 16).tolist(), int(random.integers(3))) for k in range(count)]
    rows += [(7, rows[7][1], rows[7][2]), (10, rows[10][1], rows[10][2])]  # repeated rows
    rows += [(count + k, rows[20][1], 1) for k in range(40)]  # copies
    rows += [(901, None, 1), (902, [0.5, None, 0.5], 1), (903, [float("nan")] * width, 1), (904, [float("inf")] * width, 1),
             (905, [0.5] * width, None), (910, [], 2), (911, [0.5, 0.25], 0), (1000, [-0.5] * width, 99)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, *[1] * 7) for r in rows], VECTOR_SCHEMA)


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def brute_negatives(rows, width, positives=5, negatives=10):
    kept = [(k, np.floor(np.array([*v, *[0.0] * (width - len(v))]) * 256).astype(int), label) for k, v, label in rows
            if usable(v) and label is not None]
    out = []
    for place, (key, own, label) in enumerate(kept):
        if key % 10:
            continue
        scored = sorted((-int(v @ own), k, other, at) for at, (k, v, other) in enumerate(kept) if at != place)
        for p, positive, *_ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            out += [(key, positive, rank + 1, n[1], -p, -n[0]) for rank, n in enumerate(window)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(40, 17, 33), (64, 64, 64), (3, 100, 5), (70, 1, 20)])
def test_recursive_product_is_exact(shape):
    random = np.random.default_rng(1)
    a = random.integers(-2 ** 28, 2 ** 28, shape[:2])
    b = random.integers(-2 ** 28, 2 ** 28, shape[1:])
    assert (strassen(a, b, leaf=4) == a @ b).all()


def test_heaps_merge_in_any_order():
    random = np.random.default_rng(2)
    entries = random.integers(0, 4, 500), random.integers(-5, 5, 500), np.arange(500)
    whole, left, right = BestEntries(4, 7), BestEntries(4, 7), BestEntries(4, 7)
    whole.add(*entries)
    left.add(*(x[:123] for x in entries))
    right.add(*(x[123:] for x in entries))
    right.add(*left.entries())
    assert (whole.scores == right.scores).all() and (whole.ids == right.ids).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = vector_rows()
    whole = sorted(tuple(r) for r in mine_hard_negatives(spark, frame(spark, rows), F.col("vec_id") % 10 == 0).collect())
    assert whole == brute_negatives(rows, 6)
    for name, size in {"ANCHOR_ROWS": 9, "CANDIDATE_ROWS": 50, "_MOST_TASKS": 5}.items():
        monkeypatch.setattr(f"quarry.llm.hard_negatives.{name}", size)
    assert sorted(tuple(r) for r in mine_hard_negatives(spark, frame(spark, rows), F.col("vec_id") % 10 == 0).collect()) == whole


def test_hard_negatives_of_an_empty_table(spark):
    assert mine_hard_negatives(spark, frame(spark, []), F.col("vec_id") % 10 == 0).count() == 0


def test_subvectors_are_encoded_without_loss():
    random = np.random.default_rng(3)
    for vectors in (random.integers(-3, 4, (200, 12)), np.repeat(random.integers(-900, 900, (5, 12)), 40, axis=0), np.zeros((1, 5), int)):
        entries, codes = encode_subvectors(vectors)
        assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == vectors).all()
    entries, _ = encode_subvectors(np.repeat(random.integers(-900, 900, (5, 12)), 40, axis=0))
    assert max(e.shape[1] for e in entries) >= 4  # copies end in long runs


def brute_clusters(rows, width, clusters, rounds):
    kept = [(k, np.floor(np.array(v) * 1024).astype(int)) for k, v, _ in rows if usable(v) and len(v) == width]
    order = sorted(kept, key=lambda r: (hashlib.sha256(str(r[0]).encode()).hexdigest(), r[0], r[1].tolist()))
    centroids, vectors = np.stack([v for _, v in order[:clusters]]), np.stack([v for _, v in kept])
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = distances.argmin(1)
        if step < rounds:
            centroids = np.stack([vectors[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    near = distances.min(1)
    return sorted((kept[i][0], int(own[i]), int(near[i]), int(near[own == own[i]].sum()), int(near.sum()), centroids[own[i]].tolist())
                  for i in range(len(kept)))


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (3, 0), (500, 2)])
def test_clusters_equal_brute_force(spark, monkeypatch, clusters, rounds):
    monkeypatch.setattr("quarry.llm.centroid_clusters.BLOCK_ROWS", 100)
    rows = vector_rows()
    first = F.sha2(F.col("vec_id").cast("string"), 256)
    found = cluster_vectors(spark, frame(spark, rows), first, clusters, rounds, width=6)
    assert sorted(tuple(r) for r in found.collect()) == brute_clusters(rows, 6, clusters, rounds)


def test_clusters_of_an_empty_table(spark):
    assert cluster_vectors(spark, frame(spark, []), F.col("vec_id")).count() == 0


def test_planes_become_ids_again():
    for ids in (np.array([], "<u4"), np.array([2 ** 32 - 1, 0, 77], "<u4"), np.arange(1000, dtype="<u4")):
        assert (restore_planes(compress_planes(ids)) == ids).all()


def test_documents_cross_chunks(monkeypatch):
    monkeypatch.setattr("quarry.llm.plane_files.CHUNK_IDS", 10)
    file, documents = PlaneFile(), [(-5, 3), (0, 0), (1, 25), (1, 7), (9, 5), (12, 40)]
    texts = [(key, np.arange(size, dtype="<u4") + abs(key)) for key, size in documents]
    for text in texts:
        file.add(*text)
    found = list(documents_of(file.content() + b"\n"))
    assert [(key, start) for key, start, _ in found] == [(-5, 0), (0, 3), (1, 3), (1, 28), (9, 35), (12, 40)]
    assert all((a[1] == b[2]).all() for a, b in zip(texts, found))


# Made up for this test: NULL, empty, white space, repeats, foreign scripts, invalid-looking text, special tokens, one very long.
TEXTS = [None, "", "  \n ", "one two three", "one two three", "It's  the\tlast 'word'.\n\n", "½² 日本語 é İ é ́x", "a<|endoftext|> b <|endoftext|>",
         " 'll \x1c x y \u0085z", "long words " * 9000, "x" * 50_000]


def test_token_files_hold_the_ids_of_the_library(spark, scratch):
    library = Tokenizer.from_file(VOCABULARY)
    rows = [(k * 3 - 6, text, k, "") for k, text in enumerate(TEXTS)] + [(0, TEXTS[2], 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, content string").repartition(4)
    for file_ids in (100, 1 << 23):
        path = f"{scratch}/tokens-{file_ids}"
        write_token_files(spark, docs, VOCABULARY, path, file_ids=file_ids)
        found = read_token_files(spark, path).orderBy("start").collect()
        start = 0
        for (key, text, *_), row in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
            ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (key, start, len(ids), ids.tobytes())
            start += len(ids)


def test_stored_ids_have_checksums(spark, sf001):
    rows = jobs.stored_token_ids(spark, sf001).orderBy("doc_id").collect()
    library = Tokenizer.from_file(VOCABULARY)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    for row, doc in zip(rows, texts, strict=True):
        ids = np.array([*library.encode(doc["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["doc_id"], row["n_tokens"], row["ids_crc32"]) == (doc["doc_id"], len(ids), zlib.crc32(ids.tobytes()))


def test_no_documents_give_no_ids(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(spark, docs, VOCABULARY, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_library_gets_many_words_at_a_time():
    with open(VOCABULARY, encoding="utf-8") as file:
        tokenizer = StoredWordTokenizer(file.read())
    library, given = tokenizer._library, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    tokenizer._library = Counting()
    texts = [" ".join(f"w{k}'s{k * k}\n{k}é" for k in range(at, at + 400)) for at in (0, 200, 400)]
    texts += ["w1 \u0301x ends\n", "\nw1 starts", "w1", " w1", "w1 ", "ends\n starts", "starts \nends", "a b<|endoftext|>c d", None, ""]
    for text, ids in zip(texts, tokenizer.encode_texts(texts), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert len(given) < 50  # of more than 800 distinct words


def test_repeated_words_stay_encoded():
    encoded = []

    def encode(words):
        encoded.extend(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return np.frombuffer("".join(words).encode(), np.uint8).astype("<u4"), np.cumsum(lengths) - lengths, lengths

    store = WordIds(encode, limit=3)
    for words in (["aa", "b", "aa", "c", "dd"], ["aa", "dd", "e"], ["dd", "f", "b"], ["aa", "dd", ""]):
        assert [bytes(ids.astype(np.uint8)).decode() for ids in store.of([words, [], words[::-1]])] == [
            "".join(words), "", "".join(words[::-1])]
    once = WordIds(encode, limit=3)
    encoded.clear()
    for words in (["aa", "b", "aa", "c", "dd"], ["aa", "e"]):
        list(once.of([words]))
    assert encoded == ["aa", "b", "c", "dd", "e"]


def test_long_texts_travel_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("ten bytes "), 1000).alias("text"))
    found = [row["size"] for row in map_arrow(texts, sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
