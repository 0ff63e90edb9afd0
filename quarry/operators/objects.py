"""Stored objects: whole-object reads, line scans, line counts and CSV bodies.

Input is a DataFrame with ``object_path`` and ``content`` (binary), as read
from an object table or from files with the ``binaryFile`` source (see
``quarry.sources.objects``).  Every operator works per row with built-in
functions: counting needs no shuffle, and line scans are a generator
(``posexplode``) inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pa_fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    byte_length, ends_with_lf, is_utf8, lf_count, line_count, split_pieces, strip_one_cr, utf8_lenient,
    utf8_or_null,
)
from quarry.session import ship_package

CSV_TYPE = "text/csv"


def whole_objects(objects: DataFrame) -> DataFrame:
    """One row per object: its full text (NULL if not UTF-8), size in bytes and validity."""
    return objects.select(
        "object_path",
        utf8_or_null(F.col("content")).alias("text"),
        byte_length(F.col("content")).cast("bigint").alias("n_bytes"),
        is_utf8(F.col("content")).alias("valid_utf8"),
    )


def newline_counts(objects: DataFrame) -> DataFrame:
    """LF bytes per object; an unterminated last line does not count."""
    return objects.select("object_path", lf_count(F.col("content")).alias("newline_count"))


def line_counts(objects: DataFrame) -> DataFrame:
    """Lines per object; an unterminated last line counts, a zero-byte object has none."""
    return objects.select("object_path", line_count(F.col("content")).alias("line_count"))


def line_count_discrepancies(objects: DataFrame) -> DataFrame:
    """Objects whose line count and LF count differ: non-empty ones not ending in LF."""
    both = objects.select(
        "object_path",
        line_count(F.col("content")).alias("line_count"),
        lf_count(F.col("content")).alias("newline_count"),
    )
    return both.where(F.col("line_count") != F.col("newline_count"))


def _without_final_lf(content: Column) -> Column:
    """Content minus one final LF, so cutting at LF yields exactly the lines."""
    return F.when(ends_with_lf(content), F.expr("substring(content, 1, octet_length(content) - 1)")) \
        .otherwise(content)


def text_lines(objects: DataFrame) -> DataFrame:
    """One row per line: 1-based ``line_number`` and ``line`` without its LF or CRLF.

    Blank lines stay as empty strings; a zero-byte object gives no row.
    Invalid UTF-8 bytes are replaced, so such lines exist with replacement
    characters.
    """
    nonempty = objects.where(byte_length(F.col("content")) > 0)
    pieces = nonempty.select("object_path", split_pieces(utf8_lenient(_without_final_lf(F.col("content")))).alias("p"))
    exploded = pieces.select("object_path", F.posexplode("p").alias("pos", "piece"))
    return exploded.select(
        "object_path",
        (F.col("pos") + 1).cast("bigint").alias("line_number"),
        strip_one_cr(F.col("piece")).alias("line"),
    )


def count_all_lines(objects: DataFrame) -> DataFrame:
    """Total number of lines over all objects, read as lines; one row, 0 when empty."""
    return text_lines(objects).agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))


def split_lines(objects: DataFrame) -> DataFrame:
    """Valid UTF-8 objects split at every LF into 0-based pieces, trailing empty piece and CRs kept."""
    decoded = objects.select("object_path", utf8_or_null(F.col("content")).alias("text")).where(F.col("text").isNotNull())
    return decoded.select("object_path", F.posexplode(split_pieces(F.col("text"))).alias("piece_index", "piece")) \
        .withColumn("piece_index", F.col("piece_index").cast("bigint"))


def _csv_texts(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("content_type") == F.lit(CSV_TYPE)) \
        .select("object_path", utf8_or_null(F.col("content")).alias("text")) \
        .where(F.col("text").isNotNull()) \
        .select("object_path", split_pieces(F.col("text")).alias("pieces"))


def _body_slice(pieces: Column) -> Column:
    """Pieces after the header, up to (not including) the first empty one."""
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    first_empty = F.array_position(rest, F.lit(""))
    return F.when(first_empty > 0, F.slice(rest, 1, (first_empty - 1).cast("int"))).otherwise(rest)


def csv_body_lines(objects: DataFrame, header_prefix: str | None = None) -> DataFrame:
    """Body lines of CSV objects: skip the header, stop before the first empty line.

    ``line_number`` is the 0-based piece index within the object.  With
    ``header_prefix``, only objects whose first line starts with it are read.
    """
    texts = _csv_texts(objects)
    if header_prefix is not None:
        texts = texts.where(F.get(F.col("pieces"), 0).startswith(header_prefix))
    body = texts.select("object_path", F.posexplode(_body_slice(F.col("pieces"))).alias("pos", "line"))
    return body.select("object_path", (F.col("pos") + 1).cast("bigint").alias("line_number"), "line")


def csv_data_lines(objects: DataFrame, header_prefix: str) -> DataFrame:
    """Every non-empty line after the header of CSV objects whose header starts with the prefix."""
    texts = _csv_texts(objects).where(F.get(F.col("pieces"), 0).startswith(header_prefix))
    lines = texts.select("object_path", F.posexplode("pieces").alias("pos", "line"))
    return lines.where((F.col("pos") >= 1) & (F.col("line") != F.lit(""))) \
        .select("object_path", F.col("pos").cast("bigint").alias("line_number"), "line")


def csv_pieces_with_header(objects: DataFrame, header: str) -> DataFrame:
    """All non-empty pieces, header included, of CSV objects whose first line is exactly ``header``."""
    texts = _csv_texts(objects).where(F.get(F.col("pieces"), 0) == F.lit(header))
    lines = texts.select("object_path", F.posexplode("pieces").alias("pos", "line"))
    return lines.where(F.col("line") != F.lit("")) \
        .select("object_path", F.col("pos").cast("bigint").alias("line_number"), "line")


def decode_names(notices: DataFrame, data_col: str = "data") -> DataFrame:
    """Decode a byte payload to the UTF-8 name it carries, untrimmed; NULL and ``valid`` false if invalid."""
    return notices.withColumns({
        "object_name": utf8_or_null(F.col(data_col)),
        "valid": is_utf8(F.col(data_col)),
    })


def audit_notices(objects: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per name that is stored or named by a decoded notice, with its notices and deliveries."""
    named = notices.where("valid").groupBy("object_name", "message_id").agg(
        F.count("*").alias("deliveries"), F.min("publish_time").alias("first")).groupBy("object_name").agg(
        F.count("message_id").alias("notices"), F.sum("deliveries").alias("deliveries"), F.min("first").alias("first_notice_at"))
    stored = objects.select(F.col("object_path").alias("object_name"), F.lit(True).alias("stored"), "uploaded_at")
    return stored.join(named, "object_name", "full").select(
        "object_name", F.coalesce("stored", F.lit(False)).alias("stored"),
        *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("notices", "deliveries")), "uploaded_at", "first_notice_at")


RANGE_BYTES = 1 << 16


def _range_starts(size: Column, range_bytes: int) -> Column:
    """Where each range of an object begins; an empty object has one, empty range."""
    return F.sequence(F.lit(0).cast("bigint"), F.greatest(size.cast("bigint") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))


def _with_lines_before(ranges: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("object_path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.select("object_path", "range_start", "range_bytes", "newline_count",
                         F.coalesce(F.sum("newline_count").over(earlier), F.lit(0).cast("bigint")).alias("newlines_before"))


def range_line_counts(objects: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """LF bytes in each range of each object's content, and before it.

    The ranges of an object are dealt to tasks one by one and counted there, so a
    large object is shared among workers.
    """
    content = F.col("content")
    cut = F.transform(_range_starts(byte_length(content), range_bytes), lambda start: F.struct(
        start.alias("range_start"), F.substring(content, start.cast("int") + 1, F.lit(range_bytes)).alias("part")))
    ranges = objects.select("object_path", F.inline(cut)).repartition("object_path", "range_start")
    return _with_lines_before(ranges.select(
        "object_path", "range_start", byte_length(F.col("part")).cast("bigint").alias("range_bytes"), lf_count(F.col("part")).alias("newline_count")))


def file_range_line_counts(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The same for files given by ``object_path`` and ``size_bytes``; a task reads only the bytes of its ranges.

    Paths are those that ``pyarrow.fs`` can open, such as local files, HDFS and S3.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, start, size in zip(*(batch.column(n).to_pylist() for n in ("object_path", "range_start", "range_bytes"))):
                system, own = pa_fs.FileSystem.from_uri(path)
                with system.open_input_file(own) as file:
                    found.append(file.read_at(size, start).count(b"\n"))
            yield batch.append_column("newline_count", pa.array(found, pa.int64()))

    starts = files.select("object_path", "size_bytes", F.explode(_range_starts(F.col("size_bytes"), range_bytes)).alias("range_start"))
    ranges = starts.select("object_path", "range_start", F.least(F.lit(range_bytes).cast("bigint"), F.col("size_bytes") - F.col("range_start")).alias("range_bytes"))
    ship_package(files.sparkSession)
    return _with_lines_before(ranges.repartition("object_path", "range_start").mapInArrow(
        count, "object_path string, range_start bigint, range_bytes bigint, newline_count bigint"))
