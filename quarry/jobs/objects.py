"""Jobs over the stored objects table ``bucket_objects`` and upload notices.

Line counting follows one definition throughout: a line is a maximal run of
bytes between LF bytes, and a final LF ends the last line without starting a
new one.  CR is an ordinary byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import objects as ops
from quarry.session import new_work_path
from quarry.sources.objects import read_objects
from quarry.sources.sinks import read_split, write_split, write_table, write_text_lines
from quarry.sources.tables import read_table

# LF bytes of a blob, counted over its hex digits taken two at a time.
_LF_BYTES = "CAST(len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS BIGINT)"
# Lines of a blob: LF bytes plus one for a non-empty, unterminated last line.
_LINES = (f"({_LF_BYTES} + CASE WHEN octet_length(content) > 0 AND right(hex(content), 2) <> '0A' "
          "THEN 1 ELSE 0 END)")

COUNT_NEWLINES_PER_OBJECT_SQL = f"SELECT object_path, {_LF_BYTES} AS newline_count FROM bucket_objects"

OBJECT_RANGE_LINE_COUNTS_SQL = """
WITH r AS (
  SELECT object_path, octet_length(content) AS size, hex(content) AS digits,
         unnest(range(0, greatest(octet_length(content), 1), 65536)) AS range_start
  FROM bucket_objects),
c AS (
  SELECT object_path, range_start, least(65536, size - range_start) AS range_bytes,
         CAST(len(list_filter(regexp_extract_all(substr(digits, 2 * range_start + 1, 131072), '..'), lambda b: b = '0A')) AS BIGINT)
         AS newline_count
  FROM r)
SELECT *, CAST(coalesce(sum(newline_count) OVER (PARTITION BY object_path ORDER BY range_start
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS newlines_before
FROM c
"""

COUNT_LINES_PER_OBJECT_SQL = f"SELECT object_path, CAST({_LINES} AS BIGINT) AS line_count FROM bucket_objects"

LINE_COUNT_DISCREPANCIES_SQL = f"""
SELECT object_path, line_count, newline_count FROM (
  SELECT object_path, CAST({_LINES} AS BIGINT) AS line_count, {_LF_BYTES} AS newline_count FROM bucket_objects)
WHERE line_count <> newline_count
"""

LINE_COUNT_JOB_SQL = f"SELECT CAST(COALESCE(SUM({_LINES}), 0) AS BIGINT) AS line_count FROM bucket_objects"

SCAN_WHOLE_OBJECTS_SQL = """
SELECT object_path, try(decode(content)) AS text, CAST(octet_length(content) AS BIGINT) AS n_bytes,
       try(decode(content)) IS NOT NULL AS valid_utf8
FROM bucket_objects
"""

SPLIT_LINES_SQL = """
SELECT object_path, CAST(generate_subscripts(pieces, 1) - 1 AS BIGINT) AS piece_index, unnest(pieces) AS piece
FROM (SELECT object_path, string_split(try(decode(content)), chr(10)) AS pieces
      FROM bucket_objects WHERE try(decode(content)) IS NOT NULL)
"""

CSV_BODY_LINES_SQL = """
WITH texts AS (
  SELECT object_path, string_split(try(decode(content)), chr(10)) AS pieces
  FROM bucket_objects WHERE content_type = 'text/csv' AND try(decode(content)) IS NOT NULL),
rest AS (SELECT object_path, pieces[2:] AS rest FROM texts),
body AS (
  SELECT object_path,
         CASE WHEN list_position(rest, '') IS NULL THEN rest ELSE rest[1:list_position(rest, '') - 1] END AS body
  FROM rest)
SELECT object_path, CAST(generate_subscripts(body, 1) AS BIGINT) AS line_number, unnest(body) AS line FROM body
"""

TRANSCODE_NOTIFICATION_NAMES_SQL = """
SELECT delivery_id, message_id, try(decode(data)) AS object_name, try(decode(data)) IS NOT NULL AS valid
FROM object_notifications
"""

UPLOAD_NOTICE_AUDIT_SQL = """
WITH named AS (
  SELECT try(decode(data)) AS object_name, count(DISTINCT message_id) AS notices, count(*) AS deliveries,
         min(publish_time) AS first_notice_at
  FROM object_notifications WHERE try(decode(data)) IS NOT NULL GROUP BY 1)
SELECT coalesce(o.object_path, n.object_name) AS object_name, o.object_path IS NOT NULL AS stored,
       coalesce(notices, 0) AS notices, coalesce(deliveries, 0) AS deliveries, uploaded_at, first_notice_at
FROM bucket_objects o FULL JOIN named n ON o.object_path = n.object_name
"""


def scan_whole_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object whole: decoded text (NULL if not UTF-8), byte size and validity."""
    return ops.whole_objects(read_objects(spark, tables_dir))


def count_lines_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per object, an unterminated last line counting."""
    return ops.line_counts(read_objects(spark, tables_dir))


def count_newlines_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LF bytes per object, so an unterminated last line does not count."""
    return ops.newline_counts(read_objects(spark, tables_dir))


def line_count_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects where the two line counts disagree, with both values."""
    return ops.line_count_discrepancies(read_objects(spark, tables_dir))


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects read as text lines without terminators, blank lines kept."""
    return ops.text_lines(read_objects(spark, tables_dir))


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid UTF-8 objects split at every LF into numbered pieces."""
    return ops.split_lines(read_objects(spark, tables_dir))


def csv_body_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV objects' body lines: after the header, before the first empty line."""
    return ops.csv_body_lines(read_objects(spark, tables_dir))


def line_count_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Count every line of every object and write the total as one line of text.

    The objects are read as lines and counted with a partial and a final
    aggregate; the one-row total is written to ``output_path`` (a new folder
    under the work root by default) and the written folder is read back.
    """
    output_path = output_path or new_work_path(spark, "line-count")
    total = ops.count_all_lines(read_objects(spark, tables_dir))
    write_text_lines(total.coalesce(1), "line_count", output_path)
    return spark.read.option("lineSep", "\n").text(output_path).select(F.col("value").cast("bigint").alias("line_count"))


def upload_notice_audit(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Stored objects and upload notices side by side: never announced, naming nothing stored, delivered again.

    The number of deliveries whose payload is not UTF-8, and so names nothing, is
    written to ``report_path``.
    """
    notices = ops.decode_names(read_table(spark, tables_dir, "object_notifications"))
    invalid = notices.agg(F.count_if(~F.col("valid")).alias("invalid_deliveries"))
    write_table(invalid, report_path or new_work_path(spark, "notice-audit"))
    return ops.audit_notices(read_objects(spark, tables_dir), notices)


def transcode_notification_names(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Decode each notice's payload to the object name it carries; invalid bytes go to quarantine.

    The quarantine folder (``<path>/outcome=quarantine``) receives the rows
    whose payload is not valid UTF-8, with their raw bytes, so they can be
    inspected or replayed.  Every notice is returned, with ``valid`` false
    and no name for quarantined ones.
    """
    notices = ops.decode_names(read_table(spark, tables_dir, "object_notifications")) \
        .select("delivery_id", "message_id", "object_name", "valid", "data", "publish_time")
    path = quarantine_path or new_work_path(spark, "notice-names")
    # One pass: valid rows and the quarantine (with raw bytes) land in sibling folders.
    write_split(notices, F.when(F.col("valid"), "valid").otherwise("quarantine"), path)
    columns = ["delivery_id", "message_id", "object_name", "valid"]
    return read_split(spark, path, "valid", columns, notices).unionByName(
        read_split(spark, path, "quarantine", columns, notices))


def object_range_line_counts(spark: SparkSession, tables_dir: str, range_bytes: int = ops.RANGE_BYTES) -> DataFrame:
    """Index the lines of stored objects by byte range, so that a reader can start near any line."""
    return ops.range_line_counts(read_objects(spark, tables_dir), range_bytes)
