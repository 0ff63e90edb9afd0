"""Upload notices and stored objects matched as two streams, whichever of a pair comes first.

Both streams run in order of their times.  The time that both have reached is the
frontier: nothing older can arrive on either side.  A notice waits for its object
until the frontier has passed the last moment at which the object could match, and
an object is kept as long as a notice can still name it.  What waits is carried from
batch to batch as tables, so the bounds are exact to the microsecond and the rows
do not depend on where batches are cut.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import lf_count, utf8_or_null
from quarry.streaming.sinks import CarriedBatches

MATCH_SCHEMA = "message_id string, object_name string, notice_at timestamp, found boolean, uploaded_at timestamp, newline_count bigint"
_CARRIED = {"waiting": "message_id string, object_name string, notice_at timestamp",
            "objects": "object_path string, uploaded_at timestamp, newline_count bigint",
            "frontier": "notices bigint, objects bigint"}


def first_notices(notices: DataFrame) -> DataFrame:
    """Notices from a stream of deliveries: ``message_id``, its earliest delivery, and whether this batch brought it.

    Works in update mode, where a batch gives a row for each message delivered in
    it.  The time of the batch tells new messages from redeliveries.  The state keeps
    one row per message, so a redelivery is known however late it comes.
    """
    seen = notices.withColumn("seen", F.current_timestamp())  # one value for a whole batch, also when it is retried
    return seen.groupBy("message_id").agg(
        F.min(F.struct("publish_time", "delivery_id", "data")).alias("first"), F.max("publish_time").alias("latest"),
        (F.min("seen") == F.max("seen")).alias("fresh"))


def match_notices(notices: DataFrame, objects: DataFrame, output_path: str, checkpoint_path: str,
                  within: dt.timedelta = dt.timedelta(hours=1), lateness: dt.timedelta = dt.timedelta(0), trigger=None) -> StreamingQuery:
    """Reports each notice once: ``found`` with its object's upload time and LF count, or as missing.

    An object matches if its path is the notice's name and it was uploaded at most
    ``within`` before or after the notice; of several uploads the earliest counts.  A
    notice is missing once both streams have times later than ``within`` after it.
    Rows that may come out of order by up to ``lateness`` are waited for that much
    longer.  Results go to ``matches``, notices whose name is not UTF-8 to ``invalid``.
    """
    # Through an expression, because a persisted batch must not report the order of the grouping column.
    deliveries = first_notices(notices).select(
        F.concat("message_id").alias("message_id"), F.col("first.data").alias("data"), F.col("first.publish_time").alias("at"), "latest", "fresh",
        F.lit(None).cast("string").alias("object_path"), F.lit(None).cast("bigint").alias("newline_count"))
    stored = objects.select(
        F.lit(None).cast("string").alias("message_id"), F.lit(None).cast("binary").alias("data"), F.col("uploaded_at").alias("at"),
        F.lit(None).cast("timestamp").alias("latest"), F.lit(None).cast("boolean").alias("fresh"), "object_path",
        lf_count(F.col("content")).alias("newline_count"))

    wait = (within + lateness) // dt.timedelta(microseconds=1)

    def step(batch: DataFrame, carried: dict[str, DataFrame]) -> Iterator[tuple[str, DataFrame]]:
        named = batch.where("fresh").select("message_id", utf8_or_null(F.col("data")).alias("object_name"), F.col("at").alias("notice_at"))
        uploads = batch.where(F.col("object_path").isNotNull()).select("object_path", F.col("at").alias("uploaded_at"), "newline_count")
        reached = carried["frontier"].unionByName(batch.agg(
            F.unix_micros(F.max("latest")).alias("notices"),
            F.unix_micros(F.max(F.when(F.col("object_path").isNotNull(), F.col("at")))).alias("objects"))).agg(
            F.max("notices").alias("notices"), F.max("objects").alias("objects"))
        latest = reached.first()
        both = None if None in latest else min(latest)
        known = carried["objects"].unionByName(uploads)
        asked = carried["waiting"].unionByName(named.where(F.col("object_name").isNotNull()))
        near = F.abs(F.unix_micros("notice_at") - F.unix_micros("uploaded_at")) <= within // dt.timedelta(microseconds=1)
        looked_up = asked.join(known, (F.col("object_name") == F.col("object_path")) & near, "left").groupBy(
            "message_id", "object_name", "notice_at").agg(
            F.min(F.when(F.col("object_path").isNotNull(), F.struct("uploaded_at", "newline_count"))).alias("stored")).persist()
        found = F.col("stored").isNotNull()
        decided = found if both is None else found | (F.unix_micros("notice_at") + wait < both)
        try:
            yield "matches", looked_up.where(decided).select(
                "message_id", "object_name", "notice_at", found.alias("found"), "stored.uploaded_at", "stored.newline_count")
            yield "waiting", looked_up.where(~decided).drop("stored")
        finally:
            looked_up.unpersist()
        yield "invalid", named.where(F.col("object_name").isNull()).drop("object_name")
        yield "objects", known if latest["notices"] is None else known.where(F.unix_micros("uploaded_at") + wait >= latest["notices"])
        yield "frontier", reached

    return CarriedBatches(output_path, step, _CARRIED).start(deliveries.unionByName(stored), checkpoint_path, "update", trigger)
