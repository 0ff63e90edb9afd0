"""URL rules looked up in a sorted, memory-mapped array of digests."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow, text_blocks


def split_rule(rule: str) -> tuple[str, str]:
    """Host and path of a rule like ``example.com/de/``; the path starts with the first slash."""
    host, slash, path = rule.partition("/")
    return host, slash + path


class DigestTable:
    """Rules as three flat files: sorted 64-bit XXH64 digests, their verdicts, and the full strings."""

    def __init__(self, folder: str, name: str) -> None:
        path = os.path.join(folder, name)
        size = os.path.getsize(f"{path}.digests")
        self.digests = np.memmap(f"{path}.digests", "<u8", "r") if size else np.empty(0, np.uint64)
        self.ends = np.memmap(f"{path}.ends", "<i8", "r")
        self.strings = np.memmap(f"{path}.strings", np.uint8, "r") if size else np.empty(0, np.uint8)
        self.path_lengths = self.ends[len(self.digests) + 1:]

    @staticmethod
    def write(rules: dict[str, str], folder: str, name: str) -> list[str]:
        """Writes the files of ``rules`` (rule to verdict) and returns their paths."""
        entries = sorted((xxhash.xxh64_intdigest(rule), f"{rule}\n{verdict}".encode()) for rule, verdict in rules.items())
        lengths = sorted({len(split_rule(rule)[1]) for rule in rules})
        ends = np.concatenate([[0], np.cumsum([len(e[1]) for e in entries]), lengths])
        path = os.path.join(folder, name)
        np.array([e[0] for e in entries], "<u8").tofile(f"{path}.digests")
        ends.astype("<i8").tofile(f"{path}.ends")
        with open(f"{path}.strings", "wb") as file:
            file.writelines(e[1] for e in entries)
        return [f"{path}.{part}" for part in ("digests", "ends", "strings")]

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict of each key that is a rule, by binary search; equal digests are told apart by their strings."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        found: list[str | None] = [None] * len(keys)
        hits = at < len(self.digests)
        hits[hits] = self.digests[at[hits]] == digests[hits]
        for k in np.flatnonzero(hits):
            place = int(at[k])
            while place < len(self.digests) and self.digests[place] == digests[k]:
                rule, verdict = self.strings[self.ends[place]:self.ends[place + 1]].tobytes().decode().rsplit("\n", 1)
                if rule == keys[k]:
                    found[k] = verdict
                    break
                place += 1
        return found


def _candidates(host: str, path: str, lengths: list[int], most_labels: int) -> list[str]:
    """Every rule that could fit: the host and its parent domains of up to ``most_labels``, with each path start of a rule's length."""
    starts = [path[:n] for n in lengths if n <= len(path)]
    labels = host.rsplit(".", most_labels)[-most_labels:]
    return [".".join(labels[k:]) + start for k in range(len(labels)) for start in starts]


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str], default: str = "allow", key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Host, path, longest fitting rule and verdict of every URL.

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and all its
    subdomains where the URL's path starts with the rule's path; the longest rule
    wins.  The host lies between ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; the path goes on to ``?``, ``#`` or the end.  NULL and URLs
    without ``://`` have an empty host and path and get ``default``, as do URLs that
    no rule fits.  Repeated rows each give a row, and other columns are ignored.
    """
    folder, name = tempfile.mkdtemp(prefix="url-rules-"), f"rules-{uuid.uuid4().hex}"
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    for path in DigestTable.write(rules, os.path.realpath(folder), name):
        spark.sparkContext.addFile(path)  # each executor fetches its own copy, new ones too

    most_labels = max((split_rule(rule)[0].count(".") + 1 for rule in rules), default=1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = DigestTable(SparkFiles.getRootDirectory(), name)
        lengths = table.path_lengths.tolist()
        for block in text_blocks(batches, "path"):
            keys, owners = [], []
            for row, (host, path) in enumerate(zip(block.column("host").to_pylist(), block.column("path").to_pylist())):
                own = _candidates(host, path, lengths, most_labels) if host else []
                keys += own
                owners += [row] * len(own)
            best: dict[int, tuple[str, str]] = {}
            for row, rule, verdict in zip(owners, keys, table.find(keys)):
                if verdict is not None and len(rule) > len(best.get(row, ("", ""))[0]):
                    best[row] = rule, verdict
            hits = [best.get(row, (None, default)) for row in range(block.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array([h[0] for h in hits], pa.string()), pa.array([h[1] for h in hits], pa.string())],
                ["key", "host", "path", "rule", "verdict"])

    whole = F.coalesce(pages[url].cast("string"), F.lit(""))
    place = F.regexp_extract("rest", r"(?s)\A([^/?#]*)([^?#]*)", 1), F.regexp_extract("rest", r"(?s)\A([^/?#]*)([^?#]*)", 2)
    parts = pages.select(pages[key].alias("key"), whole.alias("u")).withColumn(
        "rest", F.when(F.col("u").contains("://"), F.expr("substring(u, locate('://', u) + 3)")).otherwise("")).select(
        "key", F.translate(place[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), place[1].alias("path"))
    kind = parts.schema["key"].dataType.simpleString()
    return map_arrow(parts, run, f"key {kind}, host string, path string, rule string, verdict string").withColumnRenamed("key", key)
