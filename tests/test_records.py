import base64

import pytest
from pyspark.sql import functions as F

from quarry.jobs import records as jobs
from quarry.operators import records as rec
from tests.oracle import assert_matches_sql

CASES = [
    ("flower_parse", jobs.flower_record_parse, jobs.FLOWER_RECORD_PARSE_SQL),
    ("flower_rejects", jobs.flower_record_rejects, jobs.FLOWER_RECORD_REJECTS_SQL),
    ("ticket_fields", jobs.ticket_record_fields, jobs.TICKET_RECORD_FIELDS_SQL),
    ("flower_publish", jobs.flower_record_publish, jobs.FLOWER_RECORD_PUBLISH_SQL),
    ("ticket_publish", jobs.ticket_record_publish, jobs.TICKET_RECORD_PUBLISH_SQL),
    ("ticket_csv", jobs.ticket_csv_read, jobs.TICKET_CSV_READ_SQL),
    ("text_lines", jobs.write_text_lines, jobs.WRITE_TEXT_LINES_SQL),
    ("dedupe", jobs.topic_dedupe_redeliveries, jobs.TOPIC_DEDUPE_REDELIVERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_record_jobs_match_sql(spark, sf01, odd, name, job, sql):
    for tables in (sf01, odd):
        assert_matches_sql(job(spark, tables), sql, tables)


def test_flower_line_cases(spark):
    # Record lines made up for the test, malformed ones included on purpose.
    lines = [
        ("1.5,2.5,3.5,0.5,alpha", None),
        ("1.5,2.5,3.5,0.5,alpha,extra", None),
        ("1.5,2.5", "short"),
        ("x,2.5,3.5,0.5,alpha", "number"),
        ("", "short"),
        (" 1.5 ,+2.5e0,.5,NaN,Iris X ", None),
        ("1d,2,3,4,a", "number"),
        ("-Infinity,inf,1.,nan,b", None),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "id int, line string")
    got = {r.id: r for r in rec.parse_flower_lines(df).collect()}
    for i, (_, reason) in enumerate(lines):
        assert got[i].reason == reason, lines[i]
    assert got[1].classn == "alpha"
    assert got[5].classn == "Iris X " and got[5].sepal_width == 2.5 and got[5].petal_length == 0.5
    assert got[7].sepal_length == float("-inf") and got[7].sepal_width == float("inf")


def test_flower_parse_accounts_for_every_record(spark, sf01):
    accepted = jobs.flower_record_parse(spark, sf01).count()
    rejected = jobs.flower_record_rejects(spark, sf01).count()
    topic = spark.read.parquet(f"{sf01}/topic_records.parquet").where("topic = 'flower-records'").count()
    assert accepted + rejected == topic


def test_ticket_fields_match_base64_message(spark, sf01):
    topic = spark.read.parquet(f"{sf01}/topic_records.parquet")
    parsed = rec.parse_ticket_records(topic).where("line is not null")
    rows = parsed.select("line", F.from_json("record_value", "message STRING")["message"].alias("m")).collect()
    assert rows
    for r in rows:
        assert base64.b64decode(r.m).decode("utf-8") == r.line


def test_rejected_records_are_written(spark, sf01, scratch):
    topic = spark.read.parquet(f"{sf01}/topic_records.parquet")
    jobs.flower_record_parse(spark, sf01, f"{scratch}/flowers")
    rejects = spark.read.parquet(f"{scratch}/flowers/outcome=rejected").select("record_offset", "record_value", "reason")
    want = jobs.flower_record_rejects(spark, sf01).select("record_offset", "record_value", "reason")
    assert want.count() > 0
    assert rejects.exceptAll(want).count() == want.exceptAll(rejects).count() == 0
    accepted = jobs.ticket_record_fields(spark, sf01, f"{scratch}/tickets")
    rejects = spark.read.parquet(f"{scratch}/tickets/outcome=rejected").select("record_offset", "record_value")
    want = topic.where("topic = 'ticket-records'").join(accepted, "record_offset", "left_anti").select("record_offset", "record_value")
    assert want.count() > 0
    assert rejects.exceptAll(want).count() == want.exceptAll(rejects).count() == 0
