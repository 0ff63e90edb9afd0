"""Stored objects: an object table, or files read whole with the binaryFile source.

Both shapes give ``object_path`` and ``content`` (binary), so the operators in
``quarry.operators.objects`` serve either.  Zero-byte files appear as rows
with empty content under ``binaryFile``; the text source would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.topics import ANY_AGE, BATCH_BYTES


def read_objects(spark: SparkSession, tables_dir: str | None, table: str = "bucket_objects") -> DataFrame:
    """The stored-object table (``object_path``, ``content``, ...)."""
    return read_table(spark, tables_dir, table)


def zero_byte_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Empty files under ``path`` as object rows with empty content; hidden files and folders are left out.

    The ``binaryFile`` and text sources skip zero-byte files, yet an empty
    object has a line count of 0 and must appear.  The listing is file
    metadata from the file system, the same listing Spark's file index makes.
    """
    import fnmatch

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    depth = fs.makeQualified(root).depth()
    files = fs.listFiles(root, recursive)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        below = status.getPath().toUri().getPath().split("/")[depth + 1:]
        hidden = any(part.startswith((".", "_")) for part in below)
        if status.getLen() == 0 and not hidden and (glob is None or fnmatch.fnmatch(name, glob)):
            found.append((status.getPath().toString(), status.getModificationTime()))
    rows = spark.createDataFrame(found, "object_path string, millis bigint")
    return rows.select("object_path", F.lit(bytearray()).alias("content"), F.lit(0).cast("bigint").alias("size_bytes"),
                       F.timestamp_millis("millis").alias("uploaded_at"))


def read_object_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` as object rows: path, content, size and modification time, empty files included."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(
        F.col("path").alias("object_path"), "content", F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("uploaded_at"))
    return files.unionByName(zero_byte_files(spark, path, glob, recursive))


def read_text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files cut at LF only, with one trailing CR removed, and the file each came from.

    Spark's text source splits large files across tasks, so this is the
    scalable way to read lines of files; blank lines are kept and zero-byte
    files give no rows.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("object_path"),
                        F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"))


def stream_object_files(spark: SparkSession, path: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Files landing under ``path`` as a stream of object rows (path, content, size, time), however old they are.

    Spark's ``binaryFile`` stream skips zero-byte files; use the batch
    ``read_object_files`` (which lists them) to count those.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary").option("maxFileAge", max_file_age)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(path).select(
        F.col("path").alias("object_path"), "content", F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("uploaded_at"))
