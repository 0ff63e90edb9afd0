import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.jobs import streams
from quarry.operators.sessions import active_slices, sessionize
from tests.oracle import assert_matches_sql

GAP = 1800


def brute_sessions(rows, gap=GAP):
    by_key = {}
    for key, t in rows:
        by_key.setdefault(key, []).append(t)
    out = []
    for key, times in by_key.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > gap:
                out.append((key, start, last + dt.timedelta(seconds=gap), n))
                start, n = t, 0
            last = t
            n += 1
        out.append((key, start, last + dt.timedelta(seconds=gap), n))
    return sorted(out)


def test_hot_key_sessions_equal_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 7, 1)
    rows = []
    # One hot key with a third of the rows, plus many small keys; gaps straddle the threshold.
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else f"K{rnd.randint(0, 300)}"
        rows.append((key, base + dt.timedelta(seconds=rnd.choice([0, 60, GAP, GAP + 1, 5000]) * rnd.randint(0, 400))))
    rows += [("HOT", base), ("HOT", base), ("EDGE", base), ("EDGE", base + dt.timedelta(seconds=GAP)),
             ("EDGE", base + dt.timedelta(seconds=2 * GAP + 1))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    want = brute_sessions(rows)
    for parts in ("1", "7", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            got = sorted(tuple(r) for r in sessionize(df, F.col("k"), F.col("ts"), GAP).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == want, parts


def test_times_before_1970_are_cut_alike(spark):
    rows = [("A", dt.datetime(1969, 12, 31, 23, 35)), ("A", dt.datetime(1970, 1, 1, 0, 10))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    assert sorted(tuple(r) for r in sessionize(df, F.col("k"), F.col("ts"), GAP).collect()) == brute_sessions(rows)


def test_hot_key_is_reduced_to_its_slices(spark):
    rows = spark.range(100_000).select(F.lit("HOT").alias("k"), F.timestamp_seconds(F.col("id")).alias("ts"))
    assert active_slices(rows, F.col("k"), F.col("ts"), GAP).count() == 56
    got = sessionize(rows, F.col("k"), F.col("ts"), GAP).collect()
    assert len(got) == 1 and got[0].records == 100_000


def test_batch_plate_sessions_match_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_matches_sql(streams.ticket_plate_sessions(spark, tables), streams.STREAM_SESSION_COUNTS_SQL, tables)
