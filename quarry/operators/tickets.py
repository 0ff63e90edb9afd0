"""Parking-ticket operators: model columns, day parsing and daily counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STREET_CODES = ["street_code1", "street_code2", "street_code3"]
# Issue dates are written month/day/year with two-digit month and day.
ISSUE_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISSUE_DATE_FORMAT = "MM/dd/yyyy"


def model_columns(tickets: DataFrame) -> DataFrame:
    """The seven columns of the location model, cast as the model reads them."""
    return tickets.select(
        F.col("summons_number").cast("double").alias("summons_number"),
        "registration_state", "issuing_agency",
        *[F.col(c).cast("float").alias(c) for c in STREET_CODES],
        "violation_location",
    )


def issue_day(issue_date: Column) -> Column:
    """The issue date as a date, or NULL when it is not a real MM/DD/YYYY calendar date."""
    return F.when(issue_date.rlike(ISSUE_DATE_SHAPE), F.try_to_date(issue_date, ISSUE_DATE_FORMAT))


def daily_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per (issue_day, violation_location), with unreadable dates in the NULL-day groups.

    One hash aggregate with a map-side partial: the unreadable rows are
    counted in the same pass instead of a second scan.
    """
    return tickets.groupBy(issue_day(F.col("issue_date")).alias("issue_day"), "violation_location") \
        .agg(F.count(F.lit(1)).alias("tickets"))


# County spellings on tickets (codes and names, any case) and the borough each means.
COUNTY_BOROUGHS = {
    "NY": "Manhattan", "MN": "Manhattan", "MAN": "Manhattan", "MANHATTAN": "Manhattan", "NEW YORK": "Manhattan",
    "K": "Brooklyn", "BK": "Brooklyn", "KINGS": "Brooklyn", "BROOKLYN": "Brooklyn",
    "Q": "Queens", "QN": "Queens", "QNS": "Queens", "QUEENS": "Queens",
    "BX": "Bronx", "BRONX": "Bronx",
    "R": "Staten Island", "ST": "Staten Island", "RICH": "Staten Island", "RICHMOND": "Staten Island",
    "STATEN ISLAND": "Staten Island",
}


def borough(county: Column) -> Column:
    """The borough a county field names, matched on its trimmed upper-case text; NULL when unknown."""
    key = F.upper(F.trim(county))
    mapping = F.create_map(*[F.lit(x) for pair in COUNTY_BOROUGHS.items() for x in pair])
    return mapping[key]


def borough_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per borough, the county spellings unified; unknown or missing counties form a NULL group."""
    return tickets.groupBy(borough(F.col("violation_county")).alias("borough")) \
        .agg(F.count(F.lit(1)).alias("tickets"))


def summons_conflicts(tickets: DataFrame) -> DataFrame:
    """Ticket numbers that appear with more than one violation code, with their codes and row counts."""
    grouped = tickets.groupBy("summons_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("violation_code")).alias("violation_codes"))
    return grouped.where(F.size("violation_codes") > 1)


# Violation times are written HHMM with A or P: hour 01-12, minute 00-59.
VIOLATION_TIME_SHAPE = r"^(0[1-9]|1[0-2])[0-5][0-9][AP]\z"


def violation_hour(violation_time: Column) -> Column:
    """Hour of day 0-23 from ``HHMM`` plus ``A``/``P`` (12A is 0, 12P is 12); NULL when unreadable."""
    hour12 = F.substring(violation_time, 1, 2).cast("int") % 12
    return F.when(violation_time.rlike(VIOLATION_TIME_SHAPE),
                  hour12 + F.when(F.substring(violation_time, 5, 1) == F.lit("P"), 12).otherwise(0))


def hourly_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per hour of day; unreadable or missing times form the NULL-hour group."""
    return tickets.groupBy(violation_hour(F.col("violation_time")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("tickets"))
