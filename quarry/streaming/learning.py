"""A flower classifier that learns from a labelled stream week by week.

The classifier is a linear discriminant.  It follows from each class's number of
records and the sums and products of their measures, which are whole numbers of
ten-thousandths of a centimetre.  Such sums can be added up batch by batch in any
order with the same result, so no record is needed twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import records as rec
from quarry.streaming.sinks import CarriedBatches

PREDICTION_SCHEMA = "record_offset bigint, model_version int, predicted_class string"
_SCALE, _LARGEST = 10_000, 1000.0
_PAIRS = list(combinations_with_replacement(range(len(rec.FLOWER_MEASURES)), 2))


def discriminant(sums: dict[str, list[int]]) -> dict[str, list[float]]:
    """Per class a constant and a weight per measure; the class with the greatest score is predicted.

    ``sums`` holds per class the number of records, the sums of the measures and the
    sums of their products.
    """
    size = len(rec.FLOWER_MEASURES)
    counts = {name: own[0] for name, own in sums.items()}
    means = {name: np.array(own[1:1 + size]) / own[0] / _SCALE for name, own in sums.items()}
    scatter, total = np.eye(size) * 1e-3, sum(counts.values())
    for name, own in sums.items():
        for (i, j), product in zip(_PAIRS, own[1 + size:]):
            spread = (product / _SCALE ** 2 - own[0] * means[name][i] * means[name][j]) / total
            scatter[i, j] += spread
            if i != j:
                scatter[j, i] += spread
    weights = {name: np.linalg.solve(scatter, mean) for name, mean in means.items()}
    return {name: [float(np.log(counts[name] / total) - weights[name] @ means[name] / 2), *map(float, weights[name])] for name in sums}


def learn_weekly(records: DataFrame, classes: list[str], output_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Scores each week's flower records with what earlier weeks taught, then learns from those with a known class.

    Weeks run from Monday, by ``publish_time``, and records must come in that order.
    Of a message's deliveries the first counts.  ``predictions`` gets a row per record;
    ``model_version`` is the number of earlier weeks learned from, and version 0
    predicts nothing.  ``models`` gets the weights of every version.  Measures beyond
    ten metres count as ten metres when learning.
    """
    seen = records.withColumn("seen", F.current_timestamp())  # one value for a whole batch, also when it is retried
    firsts = seen.groupBy("message_id").agg(
        F.min(F.struct("record_offset", "topic", "record_value", "publish_time")).alias("first"),
        (F.min("seen") == F.max("seen")).alias("fresh")).select("first.*", "fresh")

    def step(batch: DataFrame, carried: dict[str, DataFrame]) -> Iterator[tuple[str, DataFrame]]:
        spark = batch.sparkSession
        flowers = rec.parse_flower_records(batch.where("fresh")).where(F.col("reason").isNull()).withColumn(
            "week", F.date_trunc("week", "publish_time").cast("date").cast("string"))
        for name in rec.FLOWER_MEASURES:
            flowers = flowers.where(~F.isnan(name) & (F.abs(name) < float("inf")))
        flowers = flowers.select("record_offset", "week", "classn", *rec.FLOWER_MEASURES).persist()
        whole = [F.round(F.greatest(F.least(F.col(m), F.lit(_LARGEST)), F.lit(-_LARGEST)) * _SCALE).cast("decimal(18,0)")
                 for m in rec.FLOWER_MEASURES]
        terms = [F.lit(1).cast("decimal(18,0)"), *whole, *(whole[i] * whole[j] for i, j in _PAIRS)]
        taught = flowers.where(F.col("classn").isin(classes)).groupBy("week", "classn").agg(
            F.array(*(F.sum(t).cast("decimal(38,0)") for t in terms)).alias("sums"))
        added = [F.sum(F.get("sums", F.lit(k))).cast("decimal(38,0)") for k in range(len(terms))]
        learned = carried["learned"].unionByName(taught).groupBy("week", "classn").agg(F.array(*added).alias("sums"))
        by_week: dict[str, dict[str, list[int]]] = {}
        for row in learned.collect():  # a row per week and class
            by_week.setdefault(row["week"], {})[row["classn"]] = list(map(int, row["sums"]))
        models = []
        for week in sorted(r["week"] for r in flowers.select("week").distinct().collect()):
            earlier = [w for w in by_week if w < week]
            totals = {name: [sum(x) for x in zip(*(by_week[w][name] for w in earlier if name in by_week[w]))]
                      for name in classes if any(name in by_week[w] for w in earlier)}
            models.append((week, len(earlier), discriminant(totals) if totals else {}))
        versions = spark.createDataFrame(models, "week string, model_version int, weights map<string,array<double>>")

        def score(name):
            own = F.col("weights")[name]
            return F.struct(sum((own[k + 1] * F.col(m) for k, m in enumerate(rec.FLOWER_MEASURES)), own[0]).alias("score"), F.lit(name).alias("name"))

        scores = F.filter(F.array(*map(score, classes)), lambda s: s["score"].isNotNull())
        try:
            yield "predictions", flowers.join(F.broadcast(versions), "week").select(  # one row per week of the batch
                "record_offset", "model_version", F.array_max(scores)["name"].alias("predicted_class"))
            yield "models", versions
            yield "learned", learned
        finally:
            flowers.unpersist()

    return CarriedBatches(output_path, step, {"learned": "week string, classn string, sums array<decimal(38,0)>"}).start(
        firsts, checkpoint_path, "update", trigger)
