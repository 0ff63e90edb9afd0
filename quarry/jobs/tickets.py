"""Parking-ticket jobs over ``parking_tickets``: filtered counts, previews, daily counts, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tickets as ops
from quarry.operators.records import TICKET_COLUMNS
from quarry.operators.tables import filtered_group_count, preview
from quarry.plans import features as feat
from quarry.session import new_work_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

TICKET_MODEL_COLUMNS_SQL = """
SELECT CAST(summons_number AS DOUBLE) AS summons_number, registration_state, issuing_agency,
       CAST(street_code1 AS FLOAT) AS street_code1, CAST(street_code2 AS FLOAT) AS street_code2,
       CAST(street_code3 AS FLOAT) AS street_code3, violation_location
FROM parking_tickets
"""

TICKET_FILTERED_GROUP_COUNT_SQL = """
SELECT issuing_agency, COUNT(*) AS count
FROM parking_tickets
WHERE registration_state = 'NY' AND street_code1 > 10000 AND street_code2 < 50000
GROUP BY issuing_agency
"""

TICKET_PREVIEW_SQL = ("SELECT * FROM parking_tickets ORDER BY summons_number, violation_code NULLS FIRST, "
                      + ", ".join(f"{c} NULLS FIRST" for c in TICKET_COLUMNS if c not in ("summons_number", "violation_code"))
                      + " LIMIT 20")

TICKET_DAILY_COUNTS_BY_PRECINCT_SQL = """
SELECT CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) AS issue_day, violation_location, COUNT(*) AS tickets
FROM parking_tickets
WHERE regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(issue_date, '%m/%d/%Y') IS NOT NULL
GROUP BY 1, 2
"""

INDEX_CATEGORIES_SKIP_SQL = """
WITH s AS (SELECT registration_state AS v, row_number() OVER (ORDER BY count(*) DESC, registration_state) - 1 AS idx
           FROM parking_tickets WHERE registration_state IS NOT NULL GROUP BY registration_state),
a AS (SELECT issuing_agency AS v, row_number() OVER (ORDER BY count(*) DESC, issuing_agency) - 1 AS idx
      FROM parking_tickets WHERE issuing_agency IS NOT NULL GROUP BY issuing_agency),
l AS (SELECT CAST(violation_location AS VARCHAR) AS v,
             row_number() OVER (ORDER BY count(*) DESC, CAST(violation_location AS VARCHAR)) - 1 AS idx
      FROM parking_tickets WHERE violation_location IS NOT NULL GROUP BY 1)
SELECT t.summons_number, CAST(s.idx AS DOUBLE) AS registration_state_index,
       CAST(a.idx AS DOUBLE) AS issuing_agency_index, CAST(l.idx AS DOUBLE) AS violation_location_index
FROM parking_tickets t
JOIN s ON t.registration_state = s.v
JOIN a ON t.issuing_agency = a.v
JOIN l ON CAST(t.violation_location AS VARCHAR) = l.v
"""

IMPUTE_MEAN_SQL = """
WITH m AS (
  SELECT avg(CAST(summons_number AS DOUBLE)) AS m0, CAST(avg(CAST(street_code1 AS FLOAT)) AS FLOAT) AS m1,
         CAST(avg(CAST(street_code2 AS FLOAT)) AS FLOAT) AS m2, CAST(avg(CAST(street_code3 AS FLOAT)) AS FLOAT) AS m3
  FROM parking_tickets)
SELECT COALESCE(CAST(summons_number AS DOUBLE), m0) AS summons_number,
       COALESCE(CAST(street_code1 AS FLOAT), m1) AS street_code1,
       COALESCE(CAST(street_code2 AS FLOAT), m2) AS street_code2,
       COALESCE(CAST(street_code3 AS FLOAT), m3) AS street_code3
FROM parking_tickets, m
"""

STAGED_FIT_TRANSFORM_SQL = """
WITH train AS (SELECT * FROM parking_tickets WHERE summons_number % 5 <> 0),
test AS (SELECT * FROM parking_tickets WHERE summons_number % 5 = 0),
m AS (
  SELECT avg(CAST(summons_number AS DOUBLE)) AS m0, CAST(avg(CAST(street_code1 AS FLOAT)) AS FLOAT) AS m1,
         CAST(avg(CAST(street_code2 AS FLOAT)) AS FLOAT) AS m2, CAST(avg(CAST(street_code3 AS FLOAT)) AS FLOAT) AS m3
  FROM train),
ix AS (SELECT issuing_agency AS v, row_number() OVER (ORDER BY count(*) DESC, issuing_agency) - 1 AS idx
       FROM train WHERE issuing_agency IS NOT NULL GROUP BY issuing_agency)
SELECT t.summons_number,
       [COALESCE(CAST(t.summons_number AS DOUBLE), m0),
        CAST(COALESCE(CAST(t.street_code1 AS FLOAT), m1) AS DOUBLE),
        CAST(COALESCE(CAST(t.street_code2 AS FLOAT), m2) AS DOUBLE),
        CAST(COALESCE(CAST(t.street_code3 AS FLOAT), m3) AS DOUBLE),
        CAST(ix.idx AS DOUBLE)] AS features
FROM test t JOIN ix ON t.issuing_agency = ix.v, m
"""


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parking_tickets")


def ticket_model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven location-model columns: ticket number as double, street codes as float."""
    return ops.model_columns(_tickets(spark, tables_dir))


def ticket_filtered_group_count(spark: SparkSession, tables_dir: str, state: str = "NY",
                                min_street_code1: int = 10000, max_street_code2: int = 50000) -> DataFrame:
    """Tickets per issuing agency for one state within street-code limits (strict)."""
    predicate = ((F.col("registration_state") == F.lit(state))
                 & (F.col("street_code1") > F.lit(min_street_code1))
                 & (F.col("street_code2") < F.lit(max_street_code2)))
    return filtered_group_count(_tickets(spark, tables_dir), "issuing_agency", predicate)


def ticket_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` tickets by ticket number, then violation code (NULL first).

    The remaining columns break ties, so the preview repeats exactly.
    """
    tickets = _tickets(spark, tables_dir)
    rest = [F.col(c).asc_nulls_first() for c in TICKET_COLUMNS if c not in ("summons_number", "violation_code")]
    return preview(tickets, [F.col("summons_number").asc(), F.col("violation_code").asc_nulls_first(), *rest], n)


def ticket_daily_counts_by_precinct(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Tickets per issue day and precinct; the number of unreadable dates is written as a report.

    The day-by-precinct aggregate is computed once and written; the report
    (one row, ``unreadable_dates``) and the result are both read from it.
    """
    base = report_path or new_work_path(spark, "ticket-daily-counts")
    write_table(ops.daily_counts(_tickets(spark, tables_dir)), f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    unreadable = counts.where(F.col("issue_day").isNull()).agg(
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("unreadable_dates"))
    write_table(unreadable.coalesce(1), f"{base}/report")
    return counts.where(F.col("issue_day").isNotNull())


def index_categories_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state, agency and location (as text) of every ticket, dropping rows with a NULL in any."""
    tickets = _tickets(spark, tables_dir).select(
        "summons_number", "registration_state", "issuing_agency",
        F.col("violation_location").cast("string").alias("violation_location"))
    indexer = feat.category_indexer(["registration_state", "issuing_agency", "violation_location"])
    indexed = indexer.fit(tickets).transform(tickets)
    return indexed.select("summons_number", "registration_state_index", "issuing_agency_index",
                          "violation_location_index")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing ticket numbers (double) and street codes (float) with their column means.

    A column without any value has no mean and stays as it is.
    """
    cols = ["summons_number", *ops.STREET_CODES]
    data = ops.model_columns(_tickets(spark, tables_dir)).select(*cols)
    filled = data.agg(*(F.count(F.nanvl(c, F.lit(None))).alias(c) for c in cols)).first()
    known = [c for c in cols if filled[c]]
    return feat.mean_imputer(known).fit(data).transform(data) if known else data


def staged_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit imputer, agency indexer and assembler on training tickets; apply them to test tickets.

    Training rows have a ticket number not divisible by 5, test rows the rest.
    Without training rows no agency is known, so no test row is kept.
    """
    tickets = _tickets(spark, tables_dir)
    numeric = ["summons_d", *ops.STREET_CODES]
    data = tickets.select("summons_number", F.col("summons_number").cast("double").alias("summons_d"),
                          *[F.col(c).cast("float").alias(c) for c in ops.STREET_CODES], "issuing_agency")
    is_test = (F.col("summons_number") % 5) == 0
    train = data.where(~is_test)
    if train.isEmpty():
        return spark.createDataFrame([], "summons_number bigint, features array<double>")
    model = feat.staged_feature_estimator(numeric, "issuing_agency").fit(train)
    scored = model.transform(data.where(is_test))
    return feat.features_as_array(scored).select("summons_number", "features")


_BOROUGH_CASE = "CASE upper(trim(violation_county)) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in ops.COUNTY_BOROUGHS.items()) + " END"

TICKET_BOROUGH_COUNTS_SQL = f"SELECT {_BOROUGH_CASE} AS borough, count(*) AS tickets FROM parking_tickets GROUP BY 1"

TICKET_SUMMONS_CONFLICTS_SQL = """
SELECT summons_number, count(*) AS rows, list_sort(list_distinct(list(violation_code))) AS violation_codes
FROM parking_tickets GROUP BY summons_number HAVING count(DISTINCT violation_code) > 1
"""


def ticket_borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per borough, with county codes and names in any case mapped to one borough."""
    return ops.borough_counts(_tickets(spark, tables_dir))


def ticket_summons_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket numbers reused with a different violation code: each with its sorted codes and row count.

    NULL codes are not counted as a code.  The set of codes per number is
    built by a partial aggregate before the shuffle, so a number repeated
    many times costs one small set per task.
    """
    return ops.summons_conflicts(_tickets(spark, tables_dir))


TICKET_HOURLY_COUNTS_SQL = """
SELECT CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END
         AS hour,
       count(*) AS tickets
FROM parking_tickets
WHERE regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
GROUP BY 1
"""


def ticket_hourly_counts(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Tickets per hour of day from the raw violation time; the number of unreadable times is reported.

    Like the daily counts, the hour aggregate is computed once and written;
    the report (one row, ``unreadable_times``) and the result both read it.
    """
    base = report_path or new_work_path(spark, "ticket-hourly-counts")
    write_table(ops.hourly_counts(_tickets(spark, tables_dir)), f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    unreadable = counts.where(F.col("hour").isNull()).agg(
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("unreadable_times"))
    write_table(unreadable.coalesce(1), f"{base}/report")
    return counts.where(F.col("hour").isNotNull())


MISSING_PLATE = "BLANKPLATE"

TICKET_TOP_PLATES_SQL = """
SELECT plate_id, count(*) AS tickets
FROM parking_tickets WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
GROUP BY plate_id ORDER BY tickets DESC, plate_id LIMIT 20
"""


def ticket_top_plates(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` plates with the most tickets (ties by plate text); missing plates are left out.

    Counting is a partial aggregate, so a fleet plate with a large share of all
    tickets costs one partial count per task; the ranking is a top-k.
    """
    tickets = _tickets(spark, tables_dir).where(
        F.col("plate_id").isNotNull() & (F.col("plate_id") != F.lit(MISSING_PLATE)))
    counts = tickets.groupBy("plate_id").agg(F.count(F.lit(1)).alias("tickets"))
    return preview(counts, [F.col("tickets").desc(), F.col("plate_id").asc()], n)
