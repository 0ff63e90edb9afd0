import os

from pyspark.sql import functions as F

from quarry.operators.records import TICKET_FIELDS
from quarry.sources.csv import read_csv, snake_case
from quarry.sources.objects import read_object_files, read_text_file_lines, stream_object_files
from quarry.operators.objects import line_counts, newline_counts
from quarry.streaming import flows
from quarry.streaming.sinks import run_to_end


def write_files(folder, contents):
    """Write files made up for the test."""
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(contents):
        with open(os.path.join(folder, f"f{i}.txt"), "wb") as f:
            f.write(c)


CASES = [(b"a\nb\n", 2, 2), (b"a\nb", 2, 1), (b"a\n\n", 2, 2), (b"a\r\nb\r\n", 2, 2), (b"a\rb\r", 1, 0), (b"", 0, 0)]


def test_file_lines_and_counts(spark, scratch):
    folder = f"{scratch}/files"
    write_files(folder, [c for c, _, _ in CASES])
    lines = read_text_file_lines(spark, folder)
    per_file = {os.path.basename(r.object_path): r["count"] for r in lines.groupBy("object_path").count().collect()}
    objects = read_object_files(spark, folder)
    lc = {os.path.basename(r.object_path): r.line_count for r in line_counts(objects).collect()}
    lf = {os.path.basename(r.object_path): r.newline_count for r in newline_counts(objects).collect()}
    for i, (_, n_lines, n_lf) in enumerate(CASES):
        name = f"f{i}.txt"
        assert lc[name] == n_lines and lf[name] == n_lf
        # The text source reads lines at LF; only a CR-only file differs, being one line there.
        assert per_file.get(name, 0) == (1 if i == 4 else n_lines)
    assert [r.line for r in lines.where(F.col("object_path").endswith("f3.txt")).collect()] == ["a", "b"]


def test_csv_with_header_and_spaces(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    # A ticket CSV made up for the test.
    with open(f"{folder}/t.csv", "w") as f:
        f.write("Summons Number,Plate ID,Street Code1\n1,AB,5\n2,,\n")
    df = read_csv(spark, folder)
    assert df.columns == ["summons_number", "plate_id", "street_code1"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "AB", 5), (2, None, None)]
    assert snake_case("Violation In Front Of Or Opposite") == "violation_in_front_of_or_opposite"
    assert [snake_case(n) for n in ["Issuer Precinct"]] == ["issuer_precinct"]
    assert len(TICKET_FIELDS) == 23


def test_file_stream_counts_each_file_once(spark, scratch):
    folder = f"{scratch}/landing"
    write_files(folder, [b"a\nb\n", b""])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_to_end(flows.object_line_counts(stream_object_files(spark, folder), out, ck))
    with open(os.path.join(folder, "late.txt"), "wb") as f:
        f.write(b"x\ny\nz")
    run_to_end(flows.object_line_counts(stream_object_files(spark, folder), out, ck))
    got = {os.path.basename(r.object_path): r.newline_count for r in spark.read.parquet(out).collect()}
    # The binaryFile stream skips the zero-byte f1.txt.
    assert got == {"f0.txt": 2, "late.txt": 2}
