"""Message records: envelopes, flower and ticket record parsing, and message building.

Flower records travel as ``{"message":"aGk=","val":"<line>"}``: a fixed
25-character prefix, the CSV line, and a 2-character suffix.  Ticket
records are JSON objects whose ``spam`` member holds the CSV line and whose
``message`` member holds the same line in base64.  All parsing is column
expressions, shared by batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_double, parse_whole

FLOWER_TOPIC = "flower-records"
TICKET_TOPIC = "ticket-records"

# Envelope around a flower line: the publisher's constant payload "hi" (base64 "aGk=") and attribute val.
ENVELOPE_PREFIX = '{"message":"aGk=","val":"'
ENVELOPE_SUFFIX = '"}'

FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FLOWER_HEADER = "sepal_length,sepal_width,petal_length,petal_width,classn"

# The 23 ticket fields in record order, with their table types.
TICKET_FIELDS = [
    ("summons_number", "bigint"), ("plate_id", "string"), ("registration_state", "string"),
    ("plate_type", "string"), ("issue_date", "string"), ("violation_code", "int"),
    ("vehicle_body_type", "string"), ("vehicle_make", "string"), ("issuing_agency", "string"),
    ("street_code1", "int"), ("street_code2", "int"), ("street_code3", "int"),
    ("violation_location", "int"), ("violation_precinct", "int"), ("issuer_precinct", "int"),
    ("issuer_command", "string"), ("issuer_squad", "string"), ("violation_time", "string"),
    ("violation_county", "string"), ("violation_in_front_of_or_opposite", "string"),
    ("house_number", "string"), ("street_name", "string"), ("violation_description", "string"),
]
TICKET_COLUMNS = [name for name, _ in TICKET_FIELDS]
TICKET_HEADER_PREFIX = "Summons Number,"


def unwrap_envelope(value: Column, prefix_len: int = len(ENVELOPE_PREFIX),
                    suffix_len: int = len(ENVELOPE_SUFFIX)) -> Column:
    """The value without its first ``prefix_len`` and last ``suffix_len`` characters; '' if too short."""
    keep = F.length(value) - (prefix_len + suffix_len)
    return F.when(keep >= 0, value.substr(F.lit(prefix_len + 1), keep)).otherwise(F.lit(""))


def wrap_envelope(line: Column) -> Column:
    """A flower line wrapped in its message envelope, as sent on the wire."""
    return F.concat(F.lit(ENVELOPE_PREFIX), line, F.lit(ENVELOPE_SUFFIX))


def parse_flower_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the four measures, ``classn`` and ``reason`` (NULL when accepted, 'short' or 'number').

    Lines are cut at every comma with no quoting; fields after the fifth are
    ignored and the class is kept exactly as written.
    """
    fields = F.split(F.col(line_col), ",", -1)
    measures = {name: parse_double(F.get(fields, i)) for i, name in enumerate(FLOWER_MEASURES)}
    any_bad = None
    for name in FLOWER_MEASURES:
        bad = F.col(name).isNull()
        any_bad = bad if any_bad is None else (any_bad | bad)
    parsed = df.withColumn("_fields", fields).withColumns(measures).withColumn("classn", F.get(fields, 4))
    reason = F.when(F.size("_fields") < 5, F.lit("short")).when(any_bad, F.lit("number"))
    return parsed.withColumn("reason", reason).drop("_fields")


def parse_flower_records(records: DataFrame) -> DataFrame:
    """Flower topic records parsed, each with ``reason`` NULL (accepted) or the rejection cause."""
    flowers = records.where(F.col("topic") == F.lit(FLOWER_TOPIC))
    return parse_flower_lines(flowers.withColumn("line", unwrap_envelope(F.col("record_value"))))


def accepted_flowers(parsed: DataFrame) -> DataFrame:
    """The parsed flower rows that were accepted, with their measures and class."""
    return parsed.where(F.col("reason").isNull()).select("record_offset", *FLOWER_MEASURES, "classn")


def rejected_flowers(parsed: DataFrame) -> DataFrame:
    """The flower records that were rejected, with the raw value and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("record_offset", "record_value", "reason")


def ticket_line(value: Column) -> Column:
    """The ``spam`` line of a ticket record, or NULL unless the value is one JSON object with a string ``spam``.

    Of repeated members the last one counts.
    """
    # Inside brackets, text after the object is either an error or a second element.
    objects = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<struct<spam:variant>>")

    def line(parsed: Column) -> Column:
        spam = F.get(parsed, 0)["spam"]
        is_text = (F.size(parsed) == 1) & (F.schema_of_variant(spam) == "STRING")
        return F.when(is_text, F.try_variant_get(spam, "$", "string"))

    ends_well = F.rtrim(value, F.lit(" \t\r\n")).endswith("}")
    # The function argument holds the parsed value, so the JSON is parsed once for all its uses.
    return F.when(ends_well, F.get(F.transform(F.array(objects), line), 0))


def ticket_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Name the comma-cut fields of a ticket line by position, all as strings kept exactly.

    Empty fields stay empty strings; positions beyond the line's field count are NULL.
    """
    fields = F.split(F.col(line_col), ",", -1)
    return df.withColumns({name: F.get(fields, i) for i, name in enumerate(TICKET_COLUMNS)})


def parse_ticket_lines(records: DataFrame) -> DataFrame:
    """Ticket topic records with their ``line`` (NULL when rejected)."""
    tickets = records.where(F.col("topic") == F.lit(TICKET_TOPIC))
    return tickets.withColumn("line", ticket_line(F.col("record_value")))


def parse_ticket_records(records: DataFrame) -> DataFrame:
    """Ticket topic records with ``line`` (NULL when rejected) and the 23 named string fields."""
    return ticket_fields(parse_ticket_lines(records))


def typed_ticket_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Ticket fields with their table types: empty or missing fields NULL, integers strictly whole."""
    fields = F.split(F.col(line_col), ",", -1)
    columns = {}
    for i, (name, type_name) in enumerate(TICKET_FIELDS):
        raw = F.get(fields, i)
        if type_name == "string":
            columns[name] = F.when(raw != F.lit(""), raw)
        else:
            columns[name] = parse_whole(raw, type_name)
    return df.withColumns(columns)


def flower_messages(lines: DataFrame) -> DataFrame:
    """One message per line: constant payload 'hi', the line in attribute ``val``, and the wire value."""
    return lines.select(
        "object_path", "line_number",
        F.lit(bytearray(b"hi")).alias("payload"),
        F.col("line").alias("val"),
        wrap_envelope(F.col("line")).alias("value"),
    )


def ticket_messages(lines: DataFrame) -> DataFrame:
    """One message per line: the line's UTF-8 bytes as payload and the line in attribute ``spam``."""
    return lines.select(
        "object_path", "line_number",
        F.encode(F.col("line"), "UTF-8").alias("payload"),
        F.col("line").alias("spam"),
    )
