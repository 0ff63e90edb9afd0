"""Rows sorted into shards of nearly equal bytes by a histogram sort.

Exact byte counts below candidate boundaries are taken over all partitions, the
boundaries around each wanted cut are refined until they are close enough, and
the rows are then exchanged once.  Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_work_path

KEY_BITS = 60
#: Bits of the key that the first count tells apart, and each further one.
FIRST_BITS, MORE_BITS = 12, 6


@dataclass
class Cut:
    """A cut at or before row (group, member), with the rows that lie before it."""

    target: float
    group: int = 0
    member: int = 0
    rows: int = 0
    size: int = 0


def _longs(values: list[int]) -> Column:
    """A constant array, sent to the session as one text."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _pairs(groups: list[int], members: list[int]) -> Column:
    """A constant array of (group, member)."""
    zipped = F.arrays_zip(_longs(groups), _longs(members))
    return zipped.cast("array<struct<group:bigint,member:bigint>>")


def _refine(counts: DataFrame, cuts: list[Cut], bits: int, tolerance: float, members: bool) -> list[Cut]:
    """Moves ``cuts`` to boundaries near their targets; returns those that fall inside one group.

    ``counts`` has ``group``, ``member`` and ``size``.  A cut starts at the first row
    of the interval (or group) that holds its target.
    """
    key = F.col("member" if members else "group")
    shift, open_cuts, first, inside_group = bits, cuts, True, []
    while open_cuts:
        step = min(FIRST_BITS if first else MORE_BITS, shift)
        inside = {(c.group, c.member >> shift) if members else (0, c.group >> shift) for c in open_cuts}
        groups, parents = (list(x) for x in zip(*sorted(inside)))
        parent = F.shiftright(key, shift)
        wanted = F.array_contains(_longs(parents), parent.cast("long"))
        if members:
            wanted = F.array_contains(_pairs(groups, parents), F.struct("group", parent.alias("member")))
        shift -= step
        found = counts.where(wanted) if members or not first else counts
        histogram = found.groupBy((F.col("group") if members else F.lit(0)).alias("g"), F.shiftright(key, shift).alias("p")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("group").alias("low"), F.max("group").alias("high"))
        intervals: dict = {}
        for row in sorted(histogram.collect()):
            intervals.setdefault((row["g"], row["p"] >> step), []).append(row)
        waiting, first = [], False
        for cut in open_cuts:
            own = (cut.group, cut.member >> shift + step) if members else (0, cut.group >> shift + step)
            size, rows = cut.size, cut.rows
            for held in intervals[own]:
                if size + held["size"] >= cut.target:
                    break
                size, rows = size + held["size"], rows + held["rows"]
            start, edge = held["p"] << shift, held["p"] + 1 << shift
            one_group = not members and held["low"] == held["high"]
            if held["size"] > tolerance and held["rows"] > 1 and (shift or one_group):
                cut.size, cut.rows = size, rows
                if members:
                    cut.member = start
                else:
                    cut.group = held["low"] if one_group else start
                waiting.append((cut, one_group))
                continue
            if size + held["size"] - cut.target < cut.target - size:
                start, size, rows = edge, size + held["size"], rows + held["rows"]
            cut.size, cut.rows = size, rows
            if members:
                cut.member = start
            else:
                cut.group, cut.member = start, 0
        open_cuts = [c for c, one_group in waiting if not one_group]
        inside_group += [c for c, one_group in waiting if one_group]
    return inside_group


def _range_number(cuts: list[Cut]) -> Column:
    """How many sorted cuts lie at or before a row; only cuts that share its first key bits are compared."""
    if not cuts:
        return F.lit(0)
    shift = KEY_BITS - FIRST_BITS
    here = [0] * ((1 << FIRST_BITS) + 1)
    for cut in cuts:
        here[cut.group >> shift] += 1
    bucket = F.shiftright("group", shift).cast("int") + 1
    earlier = F.element_at(_longs([0, *accumulate(here[:-1])]), bucket).cast("int")
    places = _pairs([c.group for c in cuts], [c.member for c in cuts])
    near = F.slice(places, earlier + 1, F.element_at(_longs(here), bucket).cast("int"))
    return earlier + F.size(F.filter(near, lambda cut: cut <= F.struct("group", "member")))


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                    overhead: int = 16, tolerance: float = 0.002, ranges_per_shard: int = 8) -> DataFrame:
    """Deals all rows into ``shards`` of nearly equal bytes; equal texts stay side by side.

    Rows are sorted by a digest of their text, then by ``key`` (an integer).  A group
    of equal texts is cut only where it is larger than ``tolerance`` times a shard,
    so a shard misses its share by at most that much or half a row.  Returns the
    whole rows with ``size`` (UTF-8 bytes of the text plus ``overhead``; NULL has
    none), ``text_crc32``, ``shard``, and ``slot``: the place in the shard's sorted
    rows, from 0 without gaps.  These four replace columns of the same name.
    The cuts are found on a small table of keys and sizes, then the rows are
    exchanged once.  Each shard is sorted in ``ranges_per_shard`` parts, by as
    many tasks; the counts before each cut give the slots without another pass.
    Rows alike in text and key share one place in the order and are never cut apart.
    """
    def content(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(""))

    def size_of(value: Column) -> Column:
        return (F.octet_length(content(value)) + overhead).cast("long")

    digest = F.shiftleft(F.crc32(content(docs[text])), 28).bitwiseOR(
        F.xxhash64(content(docs[text])).bitwiseAND(F.lit((1 << 28) - 1)))
    path = new_work_path(spark, "shard-keys")
    docs.select(docs[key].alias("key"), size_of(docs[text]).alias("size"), digest.alias("group")).write.parquet(path)
    counts = spark.read.parquet(path)
    least, most, total = counts.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    counts = counts.withColumn("member", F.col("key") - F.lit(least or 0))
    parts = shards * ranges_per_shard
    cuts = [Cut(target=(total or 0) * k / parts) for k in range(1, parts)] if total else []
    limit = tolerance * (total or 0) / shards
    if cuts:
        inside = _refine(counts, cuts, KEY_BITS, limit, members=False)
        if inside:
            _refine(counts, inside, max(1, (most - least).bit_length()), limit, members=True)
    cuts.sort(key=lambda c: (c.group, c.member))
    before = [0, *(c.rows for c in cuts)]
    first_slot = [before[k] - before[k - k % ranges_per_shard] for k in range(len(before))]
    place = F.row_number().over(Window.partitionBy("range").orderBy("group", "member")) - 1
    rows = docs.select(F.struct("*").alias("row"), digest.alias("group"), (docs[key] - F.lit(least or 0)).alias("member"))
    own = F.col("row").getField(text)
    added = {
        "size": size_of(own), "text_crc32": F.crc32(content(own)),
        "shard": F.floor(F.col("range") / ranges_per_shard).cast("int"),
        "slot": (F.col("place") + F.element_at(_longs(first_slot), F.col("range") + 1)).cast("long")}
    # The places are a step of their own: beside them, sizes and checksums would be taken before the exchange, not from the shards' texts.
    return rows.withColumn("range", _range_number(cuts)).withColumn("place", place).select(
        *(F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() not in added),
        *(value.alias(name) for name, value in added.items()))
