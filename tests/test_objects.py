import os

import pytest
from pyspark.sql import functions as F

from quarry.jobs import objects as jobs
from quarry.operators import objects as ops
from quarry.sources.objects import read_object_files
from tests.oracle import assert_matches_sql

CASES = [
    ("sql_count_newlines", jobs.count_newlines_per_object, jobs.COUNT_NEWLINES_PER_OBJECT_SQL),
    ("sql_count_lines", jobs.count_lines_per_object, jobs.COUNT_LINES_PER_OBJECT_SQL),
    ("sql_discrepancies", jobs.line_count_discrepancies, jobs.LINE_COUNT_DISCREPANCIES_SQL),
    ("sql_whole", jobs.scan_whole_objects, jobs.SCAN_WHOLE_OBJECTS_SQL),
    ("sql_split", jobs.split_lines, jobs.SPLIT_LINES_SQL),
    ("sql_csv_body", jobs.csv_body_lines, jobs.CSV_BODY_LINES_SQL),
    ("sql_line_total", jobs.line_count_job, jobs.LINE_COUNT_JOB_SQL),
    ("sql_transcode", jobs.transcode_notification_names, jobs.TRANSCODE_NOTIFICATION_NAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_object_jobs_match_sql(spark, sf01, odd, name, job, sql):
    for tables in (sf01, odd):
        assert_matches_sql(job(spark, tables), sql, tables)


def objects_of(spark, contents):
    """Objects made up for the test; some hold deliberately invalid UTF-8 bytes."""
    rows = [(f"obj-{i}", bytearray(c), "text/csv" if c.startswith(b"h") else "text/plain") for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "object_path string, content binary, content_type string")


LINE_END_CASES = [
    # bytes, lines (unterminated last counts), LF count
    (b"a\nb\n", 2, 2),
    (b"a\nb", 2, 1),
    (b"a\n\n", 2, 2),
    (b"a\r\nb\r\n", 2, 2),
    (b"a\rb\r", 1, 0),
    (b"", 0, 0),
    (b"\n", 1, 1),
    (b"x\xff\xfe\ny", 2, 1),
]


def test_line_end_cases(spark):
    df = objects_of(spark, [c for c, _, _ in LINE_END_CASES])
    lines = {r.object_path: r.line_count for r in ops.line_counts(df).collect()}
    lfs = {r.object_path: r.newline_count for r in ops.newline_counts(df).collect()}
    scanned = ops.text_lines(df).groupBy("object_path").count().collect()
    scanned = {r.object_path: r["count"] for r in scanned}
    for i, (_, n_lines, n_lf) in enumerate(LINE_END_CASES):
        assert lines[f"obj-{i}"] == n_lines
        assert lfs[f"obj-{i}"] == n_lf
        assert scanned.get(f"obj-{i}", 0) == n_lines


def test_text_lines_strip_one_cr_and_keep_blanks(spark):
    df = objects_of(spark, [b"a\r\r\n\nb\r"])
    got = [(r.line_number, r.line) for r in ops.text_lines(df).orderBy("line_number").collect()]
    assert got == [(1, "a\r"), (2, ""), (3, "b")]


def test_split_lines_round_trip(spark):
    contents = [b"a\nb\n", b"", b"x\r\ny", b"\n\n"]
    df = objects_of(spark, contents)
    pieces = ops.split_lines(df).groupBy("object_path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece_index", "piece"))), lambda s: s["piece"]),
                     "\n").alias("joined")).collect()
    joined = {r.object_path: r.joined for r in pieces}
    for i, c in enumerate(contents):
        assert joined[f"obj-{i}"] == c.decode()


def test_csv_body_stops_at_first_empty_line(spark):
    df = objects_of(spark, [b"h1,h2\n1,2\n \n3,4\n\ntrailer\n", b"h\n", b"h\n\nx", b"h\n1\n2"])
    got = sorted((r.object_path, r.line_number, r.line) for r in ops.csv_body_lines(df).collect())
    assert got == [("obj-0", 1, "1,2"), ("obj-0", 2, " "), ("obj-0", 3, "3,4"), ("obj-3", 1, "1"), ("obj-3", 2, "2")]


def test_line_total_equals_sum_of_line_counts(spark, sf01):
    total = jobs.line_count_job(spark, sf01).first().line_count
    per_object = jobs.count_lines_per_object(spark, sf01).agg(F.sum("line_count")).first()[0]
    assert total == per_object


def brute_lines(content: bytes):
    """Lines of an object cut at LF in plain Python: final LF ends the last line, one CR stripped."""
    if not content:
        return []
    if content.endswith(b"\n"):
        content = content[:-1]
    return [piece[:-1] if piece.endswith(b"\r") else piece for piece in content.split(b"\n")]


def test_text_lines_equal_brute_force(spark, sf01, odd):
    import pyarrow.parquet as pq
    for tables in (sf01, odd):
        table = pq.read_table(f"{tables}/bucket_objects.parquet", columns=["object_path", "content"]).to_pylist()
        got = {}
        for r in jobs.scan_text_lines(spark, tables).collect():
            got[(r.object_path, r.line_number)] = r.line
        want_count = 0
        for obj in table:
            for i, raw in enumerate(brute_lines(obj["content"]), start=1):
                want_count += 1
                key = (obj["object_path"], i)
                assert key in got
                try:
                    assert got[key] == raw.decode("utf-8")
                except UnicodeDecodeError:
                    pass
        assert len(got) == want_count


def test_notice_audit_matches_sql_and_reports_invalid_deliveries(spark, sf01, odd, scratch):
    for name, tables in (("plain", sf01), ("odd", odd)):
        found = jobs.upload_notice_audit(spark, tables, f"{scratch}/{name}")
        assert_matches_sql(found, jobs.UPLOAD_NOTICE_AUDIT_SQL, tables)
        invalid = spark.read.parquet(f"{scratch}/{name}").first()[0]
        notices = spark.read.parquet(f"{tables}/object_notifications.parquet").count()
        assert found.agg(F.sum("deliveries")).first()[0] + invalid == notices


def test_zero_byte_files_follow_the_reader(spark, scratch):
    for path in ("empty.txt", "sub/empty.txt", "_temporary/empty.txt"):
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        open(f"{scratch}/in/{path}", "w").close()
    assert read_object_files(spark, f"{scratch}/in", recursive=True).count() == 2
    assert read_object_files(spark, f"{scratch}/in", recursive=False).count() == 1


def test_invalid_notice_names_are_quarantined(spark, sf01, scratch):
    jobs.transcode_notification_names(spark, sf01, f"{scratch}/names").collect()
    kept = spark.read.parquet(f"{scratch}/names/outcome=quarantine")
    notices = spark.read.parquet(f"{sf01}/object_notifications.parquet")
    want = notices.where(~F.is_valid_utf8(F.col("data").cast("string"))).select("delivery_id", "data")
    assert want.count() > 0
    assert kept.select("delivery_id", "data").exceptAll(want).count() == want.exceptAll(kept.select("delivery_id", "data")).count() == 0


def test_range_counts_match_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_matches_sql(jobs.object_range_line_counts(spark, tables), jobs.OBJECT_RANGE_LINE_COUNTS_SQL, tables)


def test_ranges_of_objects_and_files_equal_brute_force(spark, scratch):
    # Made up for this test: invalid UTF-8, characters cut by a range's edge, line feeds at the edges, and an empty object.
    contents = {"a": "é\n".encode() * 40, "b": b"\n" * 21, "c": b"\xff\r\n" * 7 + b"x", "d": b"", "e": b"0123456789", "f": b"\n"}
    want = set()
    for name, content in contents.items():
        for start in range(0, max(len(content), 1), 10):
            part = content[start:start + 10]
            want.add((name, start, len(part), part.count(b"\n"), content[:start].count(b"\n")))
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
    objects = spark.createDataFrame([(n, bytearray(c)) for n, c in contents.items()], "object_path string, content binary")
    assert {tuple(r) for r in ops.range_line_counts(objects, 10).collect()} == want
    files = read_object_files(spark, scratch).select("object_path", "size_bytes")
    found = ops.file_range_line_counts(files, 10).collect()
    assert {(r[0].rsplit("/", 1)[1], *r[1:]) for r in found} == want
