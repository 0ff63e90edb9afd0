"""The operators applied to whole tables; every job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.centroid_clusters import cluster_vectors
from quarry.llm.histogram_sort import balanced_shards
from quarry.llm.language import fit_languages, identify_languages
from quarry.llm.packing import pack_documents
from quarry.llm.page_text import extract_main_text
from quarry.llm.pair_index_bpe import decode_documents, encode_documents
from quarry.llm.pivot_search import nearest_by_inner_product
from quarry.llm.plane_files import read_token_files, write_token_files
from quarry.llm.simhash import near_duplicates
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.llm.url_filter import judge_urls
from quarry.llm.weighted_sampling import compare_with_edits
from quarry.session import new_work_path
from quarry.sources.tables import read_table

#: Verdicts by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_FROM = 0.7


def _fold(folds: int, key: str = "doc_id") -> Column:
    """A row's fold: the remainder of the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three folds of four."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    return identify_languages(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return compare_with_edits(spark, read_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that fits each page's URL, and whether it is allowed."""
    return judge_urls(spark, read_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return nearest_by_inner_product(spark, read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts side by side."""
    shards = balanced_shards(spark, read_table(spark, tables_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two folds of three of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(_fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "html", "url"), carry="url").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, with checksums of the ids; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    packed = pack_documents(spark, read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    vocabulary = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    encoded = encode_documents(spark, read_table(spark, tables_dir, "documents"), vocabulary)
    return decode_documents(spark, encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, started from the rows with the smallest hashes."""
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    clusters = cluster_vectors(spark, read_table(spark, tables_dir, "embeddings"), first)
    centroid = F.concat_ws(",", F.transform("centroid", lambda x: x.cast("string")))
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to files and returns each document's place and checksum read from them.

    ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    path = new_work_path(spark, "token-ids")
    write_token_files(spark, read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
