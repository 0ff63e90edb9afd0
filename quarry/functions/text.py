"""Byte and text expressions for stored content.

Content arrives as ``binary``.  Casting binary to string in Spark keeps the
bytes as they are (no validation, no replacement), and ``replace`` and
``octet_length`` work on those bytes, so LF counting is exact even where the
content is not valid UTF-8.  Validation and decoding use Spark's UTF-8
functions, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = "\n"


def raw_text(content: Column) -> Column:
    """The bytes of ``content`` viewed as a string, unvalidated."""
    return content.cast("string")


def is_utf8(content: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(raw_text(content))


def utf8_or_null(content: Column) -> Column:
    """The content decoded as UTF-8, byte for byte, or NULL when it is not valid UTF-8."""
    return F.try_validate_utf8(raw_text(content))


def utf8_lenient(content: Column) -> Column:
    """The content decoded as UTF-8 with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw_text(content))


def byte_length(content: Column) -> Column:
    """Length of the content in bytes."""
    return F.octet_length(content)


def lf_count(content: Column) -> Column:
    """Number of LF (0x0A) bytes; CR, CRLF pairs and invalid bytes do not count."""
    text = raw_text(content)
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(LF), F.lit("")))).cast("bigint")


def ends_with_lf(content: Column) -> Column:
    """True when the last byte of the content is LF."""
    return F.substring(content, -1, 1) == F.unhex(F.lit("0A"))


def line_count(content: Column) -> Column:
    """Lines cut at LF: LF bytes, plus one for a non-empty unterminated last line."""
    open_tail = (F.octet_length(content) > 0) & ~ends_with_lf(content)
    return lf_count(content) + F.when(open_tail, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def split_pieces(text: Column) -> Column:
    """Split at every LF: n LFs give n + 1 pieces, keeping a trailing empty piece and CRs."""
    return F.split(text, LF, -1)


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing CR, as a CRLF line end leaves it after cutting at LF."""
    return F.regexp_replace(line, r"\r\z", "")
