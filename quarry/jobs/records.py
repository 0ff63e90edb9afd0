"""Jobs that publish, land, parse and deduplicate message records.

Flower and ticket lines come from CSV objects in ``bucket_objects`` and go
out as messages; the message topic ``topic_records`` comes back in and is
parsed into typed rows, with unparseable records set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import objects as objs
from quarry.operators import records as rec
from quarry.operators.distributions import distribution_distances
from quarry.operators.feeds import merge_feeds
from quarry.operators.topics import first_deliveries
from quarry.plans.training import flower_rows
from quarry.session import new_work_path
from quarry.sources.objects import read_objects
from quarry.sources import sinks
from quarry.sources.sinks import read_split, write_messages, write_split
from quarry.sources.tables import read_table

# Strict number grammar in DuckDB terms: blanks trimmed, decimals cast, nan/inf spelled out.
_BLANKS = "' \t\n\r\f\v'"


def _num_sql(field: str) -> str:
    t = f"trim({field}, {_BLANKS})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') THEN "
            f"CASE WHEN contains(lower({t}), 'nan') THEN 'nan'::DOUBLE "
            f"WHEN starts_with({t}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)")


_FLOWER_PARSED = f"""
WITH f AS (
  SELECT record_offset, record_value,
         string_split(CASE WHEN length(record_value) >= 27
                           THEN substr(record_value, 26, length(record_value) - 27) ELSE '' END, ',') AS fields
  FROM topic_records WHERE topic = 'flower-records'),
p AS (
  SELECT record_offset, record_value, len(fields) AS n_fields,
         {_num_sql('fields[1]')} AS sepal_length, {_num_sql('fields[2]')} AS sepal_width,
         {_num_sql('fields[3]')} AS petal_length, {_num_sql('fields[4]')} AS petal_width,
         fields[5] AS classn
  FROM f),
r AS (
  SELECT *, CASE WHEN n_fields < 5 THEN 'short'
                 WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL
                 THEN 'number' END AS reason
  FROM p)
"""

#: Values of first deliveries beside those of complete training rows, and the greatest gap between their shares.
FLOWER_STREAM_DRIFT_SQL = _FLOWER_PARSED + """,
firsts AS (SELECT * FROM r WHERE reason IS NULL AND record_offset IN (SELECT min(record_offset) FROM topic_records GROUP BY message_id)),
trained AS (
  SELECT * FROM flower_specimens WHERE classn IS NOT NULL AND NOT isnan(sepal_length) AND NOT isnan(sepal_width)
                                   AND NOT isnan(petal_length) AND NOT isnan(petal_width)),
v AS (
  SELECT feature, value, 1 AS trained FROM (
    UNPIVOT (SELECT sepal_length, sepal_width, petal_length, petal_width FROM trained) ON * INTO NAME feature VALUE value)
  UNION ALL
  SELECT feature, value, 0 FROM (
    UNPIVOT (SELECT sepal_length, sepal_width, petal_length, petal_width FROM firsts) ON * INTO NAME feature VALUE value)
  WHERE NOT isnan(value)),
c AS (
  SELECT feature, sum(trained) OVER w AS t, sum(1 - trained) OVER w AS a,
         sum(trained) OVER (PARTITION BY feature) AS nt, sum(1 - trained) OVER (PARTITION BY feature) AS na
  FROM v WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, CAST(max(nt) AS BIGINT) AS n_training, CAST(max(na) AS BIGINT) AS n_arrived, max(abs(t / nt - a / na)) AS distance
FROM c GROUP BY feature
"""

FLOWER_RECORD_PARSE_SQL = _FLOWER_PARSED + """
SELECT record_offset, sepal_length, sepal_width, petal_length, petal_width, classn FROM r WHERE reason IS NULL
"""

FLOWER_RECORD_REJECTS_SQL = _FLOWER_PARSED + """
SELECT record_offset, record_value, reason FROM r WHERE reason IS NOT NULL
"""

TICKET_RECORD_FIELDS_SQL = """
WITH t AS (
  SELECT record_offset,
         CASE WHEN json_valid(record_value) AND json_type(record_value, '$.spam') = 'VARCHAR'
              THEN record_value ->> '$.spam' END AS line
  FROM topic_records WHERE topic = 'ticket-records'),
s AS (SELECT record_offset, string_split(line, ',') AS f FROM t WHERE line IS NOT NULL)
SELECT record_offset, """ + ", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(rec.TICKET_COLUMNS)) + """
FROM s
"""

_CSV_TEXTS = """
WITH texts AS (
  SELECT object_path, string_split(try(decode(content)), chr(10)) AS pieces
  FROM bucket_objects WHERE content_type = 'text/csv' AND try(decode(content)) IS NOT NULL)
"""

FLOWER_RECORD_PUBLISH_SQL = _CSV_TEXTS + """,
lines AS (
  SELECT object_path, generate_subscripts(pieces, 1) - 1 AS line_number, unnest(pieces) AS line
  FROM texts WHERE pieces[1] = 'sepal_length,sepal_width,petal_length,petal_width,classn')
SELECT object_path, CAST(line_number AS BIGINT) AS line_number, 'hi'::BLOB AS payload, line AS val,
       '{"message":"aGk=","val":"' || line || '"}' AS value
FROM lines WHERE line <> ''
"""

TICKET_RECORD_PUBLISH_SQL = _CSV_TEXTS + """,
rest AS (SELECT object_path, pieces[2:] AS rest FROM texts WHERE starts_with(pieces[1], 'Summons Number,')),
body AS (
  SELECT object_path,
         CASE WHEN list_position(rest, '') IS NULL THEN rest ELSE rest[1:list_position(rest, '') - 1] END AS body
  FROM rest)
SELECT object_path, CAST(generate_subscripts(body, 1) AS BIGINT) AS line_number, encode(unnest(body)) AS payload,
       unnest(body) AS spam
FROM body
"""


def _typed_sql(i: int, name: str, type_name: str) -> str:
    field = f"f[{i + 1}]"
    if type_name == "string":
        return f"NULLIF({field}, '') AS {name}"
    duck_type = "BIGINT" if type_name == "bigint" else "INTEGER"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {duck_type}) END AS {name}"


_FILE_TICKETS = _CSV_TEXTS + """,
lines AS (
  SELECT object_path, generate_subscripts(pieces, 1) AS idx, unnest(pieces) AS line
  FROM texts WHERE starts_with(pieces[1], 'Summons Number,')),
s AS (SELECT object_path, string_split(line, ',') AS f FROM lines WHERE idx >= 2 AND line <> '')
"""
_TYPED_FIELDS = ", ".join(_typed_sql(i, n, t) for i, (n, t) in enumerate(rec.TICKET_FIELDS))

TICKET_CSV_READ_SQL = f"{_FILE_TICKETS} SELECT object_path, {_TYPED_FIELDS} FROM s"

TICKET_FEED_MERGE_SQL = f"""{_FILE_TICKETS},
r AS (
  SELECT string_split(record_value ->> '$.spam', ',') AS f FROM topic_records
  WHERE topic = 'ticket-records' AND json_valid(record_value) AND json_type(record_value, '$.spam') = 'VARCHAR'),
feeds AS (
  SELECT {", ".join(n if t != "string" else f"NULLIF({n}, '') AS {n}" for n, t in rec.TICKET_FIELDS)},
         true AS in_table, false AS in_files, false AS in_topic FROM parking_tickets
  UNION ALL SELECT {_TYPED_FIELDS}, false, true, false FROM s
  UNION ALL SELECT {_TYPED_FIELDS}, false, false, true FROM r)
SELECT {", ".join(rec.TICKET_COLUMNS)}, bool_or(in_table) AS in_table, bool_or(in_files) AS in_files, bool_or(in_topic) AS in_topic
FROM feeds WHERE summons_number IS NOT NULL GROUP BY ALL
"""

WRITE_TEXT_LINES_SQL = "SELECT record_value AS line FROM topic_records"

TOPIC_DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, min(record_offset) AS record_offset, arg_min(topic, record_offset) AS topic,
       arg_min(record_value, record_offset) AS record_value, arg_min(publish_time, record_offset) AS publish_time,
       count(*) - 1 AS redeliveries
FROM topic_records GROUP BY message_id
"""


def flower_record_parse(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse flower topic records into four measures and a class; rejects go to a side output.

    One pass writes ``<output>/outcome=accepted`` and ``<output>/outcome=rejected``
    (with ``record_value`` and ``reason``); the accepted rows are returned.
    """
    parsed = rec.parse_flower_records(read_table(spark, tables_dir, "topic_records")) \
        .select("record_offset", *rec.FLOWER_MEASURES, "classn", "record_value", "reason")
    path = output_path or new_work_path(spark, "flower-parse")
    write_split(parsed, F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"), path)
    return read_split(spark, path, "accepted", ["record_offset", *rec.FLOWER_MEASURES, "classn"], parsed)


def flower_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flower topic records that cannot be parsed, with the reason ('short' or 'number')."""
    return rec.rejected_flowers(rec.parse_flower_records(read_table(spark, tables_dir, "topic_records")))


def ticket_record_fields(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Unpack ticket topic records into 23 named string fields; non-JSON records go to a side output.

    One pass writes the accepted fields and the rejected raw values under
    ``<output>/outcome=...``; the accepted rows are returned.
    """
    parsed = rec.parse_ticket_records(read_table(spark, tables_dir, "topic_records")) \
        .select("record_offset", *rec.TICKET_COLUMNS, "record_value", "line")
    path = output_path or new_work_path(spark, "ticket-fields")
    write_split(parsed, F.when(F.col("line").isNotNull(), "accepted").otherwise("rejected"), path)
    return read_split(spark, path, "accepted", ["record_offset", *rec.TICKET_COLUMNS], parsed)


def flower_record_publish(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish every non-empty line of the flower CSV objects as a message; returns the topic read back."""
    lines = objs.csv_pieces_with_header(read_objects(spark, tables_dir), rec.FLOWER_HEADER)
    topic_path = topic_path or new_work_path(spark, "flower-topic")
    write_messages(rec.flower_messages(lines), topic_path)
    return spark.read.parquet(topic_path)


def ticket_record_publish(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish each body line of the ticket CSV objects as a message; returns the topic read back."""
    lines = objs.csv_body_lines(read_objects(spark, tables_dir), header_prefix=rec.TICKET_HEADER_PREFIX)
    topic_path = topic_path or new_work_path(spark, "ticket-topic")
    write_messages(rec.ticket_messages(lines), topic_path)
    return spark.read.parquet(topic_path)


def ticket_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticket CSV files read into typed ticket rows, one per non-empty line after the header."""
    lines = objs.csv_data_lines(read_objects(spark, tables_dir), rec.TICKET_HEADER_PREFIX)
    return rec.typed_ticket_fields(lines).select("object_path", *rec.TICKET_COLUMNS)


def ticket_feed_merge(spark: SparkSession, tables_dir: str, merged_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Merge the ticket table, the ticket CSV files and the ticket topic into one typed table without repeats.

    ``merged_path`` names the merged table of an earlier run to add to.  Distinct rows
    without a ticket number, such as file trailers, go to ``<output>/outcome=rejected``,
    the others to ``<output>/outcome=merged``.
    """
    table = read_table(spark, tables_dir, "parking_tickets")
    stored = table.select(*(F.when(F.col(n) != F.lit(""), F.col(n)).alias(n) if kind == "string" else F.col(n).try_cast(kind).alias(n)
                            for n, kind in rec.TICKET_FIELDS))
    topic = rec.parse_ticket_lines(read_table(spark, tables_dir, "topic_records")).where(F.col("line").isNotNull())
    feeds = {"table": stored, "files": ticket_csv_read(spark, tables_dir), "topic": rec.typed_ticket_fields(topic)}
    merged = merge_feeds(feeds, rec.TICKET_COLUMNS, spark.read.parquet(merged_path) if merged_path else None)
    path = output_path or new_work_path(spark, "merged-tickets")
    write_split(merged, F.when(F.col("summons_number").isNull(), "rejected").otherwise("merged"), path)
    return read_split(spark, path, "merged", merged.columns, merged)


def flower_stream_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the measurements of first deliveries have drifted from those the flower model is trained on."""
    trained = flower_rows(read_table(spark, tables_dir, "flower_specimens"), rec.FLOWER_MEASURES)
    arrived = rec.accepted_flowers(rec.parse_flower_records(first_deliveries(read_table(spark, tables_dir, "topic_records"))))
    return distribution_distances(trained, arrived, rec.FLOWER_MEASURES).withColumnsRenamed(
        {"n_left": "n_training", "n_right": "n_arrived"})


def write_text_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every raw topic record value as a text line, then read the folder back as lines."""
    output_path = output_path or new_work_path(spark, "record-lines")
    sinks.write_text_lines(read_table(spark, tables_dir, "topic_records"), "record_value", output_path)
    return spark.read.option("lineSep", "\n").text(output_path).withColumnRenamed("value", "line")


def topic_dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first delivery of each message id and count the later redeliveries."""
    return first_deliveries(read_table(spark, tables_dir, "topic_records"))
