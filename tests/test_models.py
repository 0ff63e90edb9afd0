import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.jobs import models


def largest_class_share(spark, tables):
    flowers = spark.read.parquet(f"{tables}/flower_specimens.parquet").where("classn is not null")
    counts = [r["count"] for r in flowers.groupBy("classn").count().collect()]
    return max(counts) / sum(counts)


def test_logistic_probabilities_and_accuracy(spark, sf01):
    scored = models.fit_logistic_elastic_net(spark, sf01)
    flowers = spark.read.parquet(f"{sf01}/flower_specimens.parquet")
    rows = scored.join(flowers.select("specimen_id", "classn"), "specimen_id").collect()
    labels = [r.predicted_class for r in rows]
    assert set(labels) <= {"Iris-amoena", "Iris-borealis", "Iris-cerulea"}
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-9 and all(0 <= p <= 1 for p in r.probability)
    correct = sum(r.predicted_class == r.classn for r in rows) / len(rows)
    assert correct > largest_class_share(spark, sf01)


def test_tree_tuning_laws(spark, sf01):
    r = models.flower_tree_tuning(spark, sf01).first()
    total = spark.read.parquet(f"{sf01}/flower_specimens.parquet").count()
    assert r.n_train + r.n_test + r.n_dropped == total
    assert r.best_max_depth in (2, 5, 10)
    assert r.test_accuracy >= 0.9


def test_save_load_identical_and_no_silent_overwrite(spark, sf001, scratch):
    path = f"{scratch}/model"
    rows = models.model_save_load(spark, sf001, model_path=path).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)
    with pytest.raises(Exception):
        models.flower_model_training(spark, sf001, model_path=path)
    models.flower_model_training(spark, sf001, model_path=path, overwrite=True)
    assert "predicted_class" in PipelineModel.load(path).transform(
        spark.read.parquet(f"{sf001}/flower_specimens.parquet").dropna()).columns


def test_flower_model_training_mapping(spark, sf001, scratch):
    rows = models.flower_model_training(spark, sf001, model_path=f"{scratch}/m").orderBy("label_index").collect()
    assert [r.label_index for r in rows] == [0.0, 1.0, 2.0]
    assert rows[0].n_rows >= rows[1].n_rows >= rows[2].n_rows


def test_ticket_location_laws(spark, sf01, scratch):
    r = models.ticket_location_training(spark, sf01, model_path=f"{scratch}/t").first()
    tickets = spark.read.parquet(f"{sf01}/parking_tickets.parquet")
    assert r.n_train + r.n_test + r.n_dropped == tickets.count()
    assert r.n_dropped > 0
    from quarry.plans import features as feat
    data = models._ticket_model_frame(tickets).withColumn(
        "part", feat.train_test_part(F.col("summons_number").cast("bigint"), models.SEED))
    test = data.where("part = 'test' AND violation_location IS NOT NULL")
    majority = test.groupBy("violation_location").count().agg(F.max("count")).first()[0] / test.count()
    assert r.test_accuracy > majority
    model = PipelineModel.load(f"{scratch}/t")
    assert "predicted_label" in model.transform(
        models._ticket_model_frame(tickets).drop("violation_location")).columns


def test_digit_training_and_batch_inference(spark, sf01, scratch):
    path = f"{scratch}/digits"
    r = models.digit_classifier_training(spark, sf01, model_path=path).first()
    total = spark.read.parquet(f"{sf01}/digit_images.parquet").count()
    assert r.n_train + r.n_test + r.n_dropped == total
    assert r.test_accuracy >= 0.8
    loss = spark.read.parquet(path + "_loss").orderBy("iteration").collect()
    assert r.final_loss < loss[0].loss and len(loss) == r.iterations + 1
    images = spark.read.parquet(f"{sf01}/digit_images.parquet")
    a = models.score_images(spark, images, path, batch_size=64)
    b = models.score_images(spark, images.repartition(3), path, batch_size=7)
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()
    labelled = a.where(F.trim("label").rlike("^[0-9]$"))
    share = labelled.agg(F.avg((F.col("prediction.class") == F.trim("label").cast("int")).cast("double"))).first()[0]
    assert share >= 0.8


_SCORE_ELSEWHERE = """
import sys
from pyspark.ml import PipelineModel
from quarry.session import build_session
spark = build_session(master="local[2]")
rows = spark.read.parquet(sys.argv[2])
PipelineModel.load(sys.argv[1]).transform(rows).select("specimen_id", "predicted_class").write.parquet(sys.argv[3])
spark.stop()
"""


def test_saved_model_scores_alike_in_another_process(spark, sf001, scratch):
    before = models.model_save_load(spark, sf001, model_path=f"{scratch}/model")
    spark.read.parquet(f"{sf001}/flower_specimens.parquet").join(before, "specimen_id").select(
        "specimen_id", *models.MEASURES).write.parquet(f"{scratch}/rows")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", _SCORE_ELSEWHERE, f"{scratch}/model", f"{scratch}/rows", f"{scratch}/scored"],
                   cwd=root, check=True, timeout=300)
    after = spark.read.parquet(f"{scratch}/scored")
    assert after.count() > 0
    assert before.select("specimen_id", "prediction_before").exceptAll(after).count() == 0


def test_scoring_batches_are_full_but_the_last(spark):
    from quarry.plans.inference import batch_classifier

    def factory():
        return lambda x: np.eye(100)[[len(x)] * len(x)]  # the "class" of a row is the size of its batch

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = spark.range(0, 200, 1, 1).select(F.array(F.col("id").cast("double")).alias("x"))
        sizes = rows.select(batch_classifier(factory)("x")["class"].alias("n")).groupBy("n").count().collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["n"]: r["count"] for r in sizes} == {64: 192, 8: 8}


def test_network_beats_the_linear_model_on_moved_digits(spark, sf01, scratch):
    found = {r["shift"]: r for r in models.digit_network_training(spark, sf01, f"{scratch}/network").collect()}
    assert set(found) == set(models.SHIFTS) and len({r.images for r in found.values()}) == 1
    network, linear = (sum(r[f"{kind}_accuracy"] for name, r in found.items() if name != "none") / 4 for kind in ("network", "linear"))
    assert network >= 0.9 and network >= linear
    loss = [r.loss for r in spark.read.parquet(f"{scratch}/network_loss").orderBy("iteration").collect()]
    assert loss[-1] < loss[0] and len(loss) > 10
    images = spark.read.parquet(f"{sf01}/digit_images.parquet")
    scored = models.score_images(spark, images, f"{scratch}/network")
    own = MultilayerPerceptronClassificationModel.load(f"{scratch}/network").transform(
        images.where("size(image) = 784").select("image_id", array_to_vector(F.transform("image", lambda p: p / 255)).alias("features")))
    both = scored.join(own.select("image_id", F.col("prediction").alias("own")), "image_id")
    assert both.count() == scored.count() == both.where("prediction.class = own").count()
