"""Strict number parsing for text fields.

Spark's own cast accepts forms a record format may not (``1d``, ``1f``), so
the accepted grammar is checked first with a regular expression and only
then cast, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinities, any case, with an optional sign.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"
# A whole number: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_double(text: Column) -> Column:
    """Text to double under the strict grammar; NULL when the text is not a number.

    Surrounding white space is ignored.  NaN and infinities are kept.
    """
    t = strip_blanks(text)
    special = t.rlike(SPECIAL_PATTERN)
    lowered = F.lower(t)
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(special & lowered.contains("nan"), F.lit(float("nan")))
            .when(special & lowered.startswith("-"), F.lit(float("-inf")))
            .when(special, F.lit(float("inf"))))


def parse_whole(text: Column, type_name: str = "bigint") -> Column:
    """Text to an integer type when it is exactly a whole number (no blanks); otherwise NULL."""
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast(type_name))
