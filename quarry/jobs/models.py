"""Model jobs: flower classifiers and tuning, the ticket location model, the digit classifier.

Models are saved to caller-given paths (a fresh folder under the work root
by default) and never overwrite an existing path unless asked.  Results come
back as DataFrames; only model parameters and fold scores (a few numbers per
grid point) pass through the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.images import PIXELS, is_valid_image, shift
from quarry.functions.numbers import strip_blanks
from quarry.operators.tickets import STREET_CODES, model_columns
from quarry.plans import features as feat
from quarry.plans import networks as nets
from quarry.plans import training as tr
from quarry.plans.inference import batch_classifier, linear_scorer_factory, network_scorer_factory
from quarry.session import new_work_path, ship_package
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SEED = 42
LARGEST_PIXEL = 255.0
#: Pixels down and to the right by which held-out images are moved.
SHIFTS = {"none": (0, 0), "up": (-2, 0), "down": (2, 0), "left": (0, -2), "right": (0, 2)}


def _save(model, path: str, overwrite: bool) -> None:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def _flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flower_specimens")


def _summary_frame(spark: SparkSession, row: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([row], schema)


# ----------------------------------------------------------------------------- flower models

def fit_flower_model(rows: DataFrame, reg_param: float = 0.3, elastic_net: float = 0.8,
                     max_iter: int = 1000) -> PipelineModel:
    """Label indexer, assembler and elastic-net logistic model fitted on ``rows``; predicts class names."""
    label_model = tr.fit_label_indexer(rows, "classn")
    stages = tr.feature_stages(MEASURES)
    fitted = PipelineModel(stages=[label_model]).transform(rows)
    inner = Pipeline(stages=[*stages, tr.elastic_net_logistic(reg_param, elastic_net, max_iter)]).fit(fitted)
    return PipelineModel(stages=[*inner.stages, tr.decoder(list(label_model.labels), "predicted_class")])


def fit_logistic_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net multinomial logistic regression of class on the four measures, over all usable rows.

    Returns each used specimen with its predicted class and the class
    probabilities in label-index order.
    """
    rows = tr.flower_rows(_flowers(spark, tables_dir), MEASURES)
    model = fit_flower_model(rows)
    scored = model.transform(rows)
    return scored.select("specimen_id", "predicted_class", vector_to_array("probability").alias("probability"))


def fit_decision_tree(spark: SparkSession, tables_dir: str, max_depth: int = 2) -> DataFrame:
    """A seeded depth-2 Gini tree (32 bins) of class on the four measures; each row's predicted class."""
    rows = tr.flower_rows(_flowers(spark, tables_dir), MEASURES)
    label_model = tr.fit_label_indexer(rows, "classn")
    labelled = label_model.transform(rows)
    inner = Pipeline(stages=[*tr.feature_stages(MEASURES), tr.depth_tree(max_depth, SEED)]).fit(labelled)
    scored = tr.decoder(list(label_model.labels), "predicted_class").transform(inner.transform(labelled))
    return scored.select("specimen_id", "predicted_class")


def _with_fold(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fold", feat.fold_of(F.col("specimen_id"), SEED, 3))


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold weighted F1 of the flower logistic model for each regularisation value, best marked."""
    rows = tr.flower_rows(_flowers(spark, tables_dir), MEASURES)
    labelled = tr.fit_label_indexer(rows, "classn").transform(_with_fold(rows))
    lr = tr.elastic_net_logistic()
    tuned = tr.cross_validate(labelled, lr, lr.regParam, tr.LOGISTIC_REG_GRID, tr.feature_stages(MEASURES))
    best = tuned.best_index
    out = [(float(v), float(m), i == best) for i, (v, m) in enumerate(zip(tuned.grid_values, tuned.avg_metrics))]
    return spark.createDataFrame(out, "reg_param double, avg_weighted_f1 double, is_best boolean")


def _tune_flowers(spark: SparkSession, tables_dir: str, estimator, param, values, poly_degree=None, scale=False):
    flowers = _flowers(spark, tables_dir)
    usable = tr.flower_rows(flowers, MEASURES)
    parted = usable.withColumn("part", feat.train_test_part(F.col("specimen_id"), SEED))
    train = _with_fold(parted.where(F.col("part") == "train"))
    test = parted.where(F.col("part") == "test")
    label_model = tr.fit_label_indexer(train, "classn")
    tuned = tr.cross_validate(label_model.transform(train), estimator, param, values,
                              tr.feature_stages(MEASURES, poly_degree, scale))
    decode = tr.decoder(list(label_model.labels), "predicted_class")
    scored = decode.transform(tuned.best_model.transform(test))
    hit = F.when(F.col("predicted_class") == F.col("classn"), 1.0).otherwise(0.0)
    figures = scored.agg(F.avg(hit).alias("acc"), F.count(F.lit(1)).alias("n_test")).first()
    in_train = tr.usable_flower(MEASURES) & (feat.train_test_part(F.col("specimen_id"), SEED) == F.lit("train"))
    totals = flowers.agg(F.count(F.lit(1)).alias("n_all"), F.count_if(in_train).alias("n_train")).first()
    summary = {"cv_weighted_f1": float(tuned.avg_metrics[tuned.best_index]), "test_accuracy": figures.acc,
               "n_train": totals.n_train, "n_test": figures.n_test,
               "n_dropped": totals.n_all - totals.n_train - figures.n_test}
    return tuned, label_model, summary


def flower_logistic_tuning(spark: SparkSession, tables_dir: str, poly_degree: int | None = None,
                           scale: bool = False) -> DataFrame:
    """Tune the elastic-net logistic model's regularisation by 3-fold CV on training rows; test it.

    Polynomial expansion and scaling are optional stages, off by default.
    """
    lr = tr.elastic_net_logistic()
    tuned, _, summary = _tune_flowers(spark, tables_dir, lr, lr.regParam, tr.LOGISTIC_REG_GRID, poly_degree, scale)
    summary["best_reg_param"] = float(tuned.grid_values[tuned.best_index])
    return _summary_frame(spark, summary, "best_reg_param double, cv_weighted_f1 double, test_accuracy double, "
                                          "n_train bigint, n_test bigint, n_dropped bigint")


def flower_tree_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the tree depth (2, 5, 10) by 3-fold CV on training rows; test the refitted best tree."""
    tree = tr.depth_tree(2, SEED)
    tuned, _, summary = _tune_flowers(spark, tables_dir, tree, tree.maxDepth, tr.TREE_DEPTH_GRID)
    summary["best_max_depth"] = int(tuned.grid_values[tuned.best_index])
    return _summary_frame(spark, summary, "best_max_depth int, cv_weighted_f1 double, test_accuracy double, "
                                          "n_train bigint, n_test bigint, n_dropped bigint")


def best_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-by-feature weights of the cross-validated flower logistic model (intercepts excluded)."""
    lr = tr.elastic_net_logistic()
    tuned, label_model, _ = _tune_flowers(spark, tables_dir, lr, lr.regParam, tr.LOGISTIC_REG_GRID)
    matrix = tuned.best_model.stages[-1].coefficientMatrix.toArray()
    rows = [(label_model.labels[k], MEASURES[j], float(matrix[k, j]))
            for k in range(matrix.shape[0]) for j in range(matrix.shape[1])]
    return spark.createDataFrame(rows, "classn string, feature string, weight double")


def flower_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Fit the flower scoring model on all usable rows and save it; returns the label mapping.

    The saved model reads the four measures and writes ``predicted_class``,
    so a stream can score rows without a class.
    """
    rows = tr.flower_rows(_flowers(spark, tables_dir), MEASURES)
    model = fit_flower_model(rows)
    _save(model, model_path or new_work_path(spark, "flower-model"), overwrite)
    return feat.label_index_table(rows, "classn").withColumnRenamed("frequency", "n_rows")


def model_save_load(spark: SparkSession, tables_dir: str, model_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Score with the fitted flower model, save it, load it back and score again; both predictions per row."""
    flowers = _flowers(spark, tables_dir)
    rows = tr.flower_rows(flowers, MEASURES)
    model = fit_flower_model(rows)
    path = model_path or new_work_path(spark, "flower-model")
    _save(model, path, overwrite)
    loaded = PipelineModel.load(path)
    scoring = feat.complete_rows(flowers, MEASURES, allow_nan=False)
    before = model.transform(scoring).select("specimen_id", *MEASURES, F.col("predicted_class").alias("prediction_before"))
    return loaded.transform(before).select("specimen_id", "prediction_before", F.col("predicted_class").alias("prediction_after"))


# ----------------------------------------------------------------------------- ticket location model

def _ticket_model_frame(tickets: DataFrame) -> DataFrame:
    return model_columns(tickets).withColumn("violation_location", F.col("violation_location").cast("string"))


def train_ticket_model(tickets: DataFrame, reg_param: float = 0.01):
    """Split tickets, fit the location pipeline on training rows, return (scoring model, summary)."""
    data = _ticket_model_frame(tickets).withColumn(
        "part", feat.train_test_part(F.col("summons_number").cast("bigint"), SEED))
    numeric = ["summons_number", *STREET_CODES]
    pipeline = tr.ticket_location_estimator(numeric, ["registration_state", "issuing_agency"],
                                           "violation_location", "issuing_agency", reg_param)
    train = data.where(F.col("part") == "train")
    fitted = pipeline.fit(train)
    test_scored = fitted.transform(data.where(F.col("part") == "test"))
    figures = test_scored.agg(F.avg(F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0)).alias("acc"),
                              F.count(F.lit(1)).alias("n_test")).first()
    # Training rows survive the fitted indexers exactly when their three categories are present.
    kept = F.col("registration_state").isNotNull() & F.col("issuing_agency").isNotNull() \
        & F.col("violation_location").isNotNull() & (F.col("part") == F.lit("train"))
    totals = data.agg(F.count(F.lit(1)).alias("n_all"), F.count_if(kept).alias("n_train")).first()
    summary = {"test_accuracy": figures.acc, "n_train": totals.n_train, "n_test": figures.n_test,
               "n_dropped": totals.n_all - totals.n_train - figures.n_test}
    return tr.scoring_model(fitted, 2, "predicted_label"), summary


def ticket_location_training(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """Train, save and evaluate the model predicting a ticket's precinct from number, street codes and agency.

    ``n_dropped`` counts rows dropped for a NULL or unseen state, agency or
    location, in both sets.
    """
    model, summary = train_ticket_model(read_table(spark, tables_dir, "parking_tickets"))
    _save(model, model_path or new_work_path(spark, "ticket-model"), overwrite)
    return _summary_frame(spark, summary, "test_accuracy double, n_train bigint, n_test bigint, n_dropped bigint")


def fill_locations(tickets: DataFrame, model: PipelineModel) -> DataFrame:
    """Every ticket's number and precinct, the missing ones predicted, with ``location_source``.

    Sources are 'given', 'predicted', and 'missing' where the model cannot score a
    ticket.  Only tickets without a precinct are scored.
    """
    given = tickets.where(F.col("violation_location").isNotNull()).select(
        "summons_number", "violation_location", F.lit("given").alias("location_source"))
    unknown = model_columns(tickets.where(F.col("violation_location").isNull())).drop("violation_location")
    predicted = tr.predict_or_null(model, unknown.withColumn("ticket", F.col("summons_number").cast("bigint")), "predicted_label")
    return given.unionByName(predicted.select(
        F.col("ticket").alias("summons_number"), F.col("predicted_label").cast("int").alias("violation_location"),
        F.when(F.col("predicted_label").isNull(), "missing").otherwise("predicted").alias("location_source")))


def ticket_location_backfill(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                             output_path: str | None = None) -> DataFrame:
    """Fill in missing precincts with the saved location model (trained first when no path is given).

    The number of tickets per source is written beside the result as ``<output_path>_sources``.
    """
    if model_path is None:
        model_path = new_work_path(spark, "ticket-model")
        ticket_location_training(spark, tables_dir, model_path)
    path = output_path or new_work_path(spark, "ticket-locations")
    write_table(fill_locations(read_table(spark, tables_dir, "parking_tickets"), PipelineModel.load(model_path)), path)
    filled = spark.read.parquet(path)
    write_table(filled.groupBy("location_source").agg(F.count("*").alias("tickets")), f"{path}_sources")
    return filled


# ----------------------------------------------------------------------------- digit classifier

def _usable_digit():
    """True for images of exactly 784 values whose label, trimmed, is one digit."""
    return is_valid_image(F.col("image")) & strip_blanks(F.col("label")).rlike(r"^[0-9]$")


def _digit_rows(images: DataFrame) -> DataFrame:
    """Usable images with their digit as a numeric ``label``."""
    return images.where(_usable_digit()).withColumn("label", strip_blanks(F.col("label")).cast("double"))


def train_digit_classifier(images: DataFrame, reg_param: float = 0.01, max_iter: int = 100):
    """Fit a 10-class logistic model on the pixel arrays; return (model, train rows, test rows)."""
    rows = _digit_rows(images).withColumn("part", feat.train_test_part(F.col("image_id"), SEED))
    rows = rows.withColumn("features", array_to_vector("image"))
    train = rows.where(F.col("part") == "train")
    test = rows.where(F.col("part") == "test")
    model = tr.LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                  regParam=reg_param, maxIter=max_iter).fit(train)
    return model, train, test


def digit_classifier_training(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """Train and save the digit classifier, record its loss per iteration, report held-out accuracy.

    The loss history is written beside the model as ``<model_path>_loss``.
    """
    images = read_table(spark, tables_dir, "digit_images")
    model, train, test = train_digit_classifier(images)
    path = model_path or new_work_path(spark, "digit-model")
    _save(model, path, overwrite)
    history = [(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
    spark.createDataFrame(history, "iteration int, loss double").coalesce(1).write \
        .mode("overwrite" if overwrite else "errorifexists").parquet(path + "_loss")
    scored = model.transform(test)
    figures = scored.agg(F.avg(F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0)).alias("acc"),
                         F.count(F.lit(1)).alias("n_test")).first()
    in_train = _usable_digit() & (feat.train_test_part(F.col("image_id"), SEED) == F.lit("train"))
    totals = images.agg(F.count(F.lit(1)).alias("n_all"), F.count_if(in_train).alias("n_train")).first()
    summary = {"test_accuracy": figures.acc, "n_train": totals.n_train, "n_test": figures.n_test,
               "n_dropped": totals.n_all - totals.n_train - figures.n_test,
               "iterations": int(model.summary.totalIterations), "final_loss": history[-1][1]}
    return _summary_frame(spark, summary, "test_accuracy double, n_train bigint, n_test bigint, n_dropped bigint, "
                                          "iterations int, final_loss double")


def train_digit_network(blocks: DataFrame, moves: list[tuple[int, int]], hidden: tuple[int, ...] = (64,),
                        max_iter: int = 100) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """A network with hidden layers, fitted by back-propagation on moved images, and its loss per iteration."""
    layers = [PIXELS, *hidden, 10]
    start = nets.network_model(blocks.sparkSession, layers, seed=SEED).weights.toArray()
    weights, losses = nets.minimise(nets.mean_loss(blocks, layers, moves), start, max_iter)
    return nets.network_model(blocks.sparkSession, layers, weights), losses


def train_linear_digits(blocks: DataFrame, moves: list[tuple[int, int]], reg_param: float = 0.001,
                        max_iter: int = 100) -> MultilayerPerceptronClassificationModel:
    """A multinomial logistic model of moved images: a network without hidden layers."""
    layers = [PIXELS, 10]
    objective, plain = nets.standardised(nets.mean_loss(blocks, layers, moves), *nets.pixel_spread(blocks, moves), 10, reg_param)
    weights, _ = nets.minimise(objective, np.zeros((PIXELS + 1) * 10), max_iter)
    return nets.network_model(blocks.sparkSession, layers, plain(weights))


def _shifted_copies(rows: DataFrame, shifts: dict[str, tuple[int, int]]) -> DataFrame:
    """Every image moved in each of the named ways, as ``shift`` and ``features``."""
    copies = F.array(*(F.struct(F.lit(name).alias("shift"), shift(F.col("image"), *by).alias("pixels")) for name, by in shifts.items()))
    scaled = F.transform("pixels", lambda p: p / LARGEST_PIXEL)
    return rows.select("label", F.inline(copies)).select("label", "shift", array_to_vector(scaled).alias("features"))


def digit_network_training(spark: SparkSession, tables_dir: str, model_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Train a digit network and a linear classifier, and compare them on held-out images moved by two pixels.

    Both learn from the same training images and their moved copies.  The network is
    saved for ``score_images``, with its loss per iteration beside it as ``<model_path>_loss``.
    """
    rows = _digit_rows(read_table(spark, tables_dir, "digit_images")).withColumn("part", feat.train_test_part(F.col("image_id"), SEED))
    moves = list(product((-2, 0, 2), repeat=2))  # also diagonal ones
    train = nets.image_blocks(rows.where(F.col("part") == "train"), 1 / LARGEST_PIXEL).persist()
    try:
        network, losses = train_digit_network(train, moves)
        linear = train_linear_digits(train, moves)
    finally:
        train.unpersist()
    path = model_path or new_work_path(spark, "digit-network")
    _save(network, path, overwrite)
    write_table(spark.createDataFrame(list(enumerate(losses)), "iteration int, loss double").coalesce(1), path + "_loss", overwrite)
    scored = _shifted_copies(rows.where(F.col("part") == "test"), SHIFTS)
    for name, model in (("network", network), ("linear", linear)):
        scored = model.transform(scored).select(
            *scored.columns, (F.col("prediction") == F.col("label")).cast("double").alias(name))
    found = scored.groupBy("shift").agg(F.count("*").alias("images"), F.avg("network").alias("network_accuracy"),
                                        F.avg("linear").alias("linear_accuracy"))
    every = spark.createDataFrame([(name,) for name in SHIFTS], "shift string")
    return every.join(found, "shift", "left").select(
        "shift", F.coalesce("images", F.lit(0).cast("bigint")).alias("images"), "network_accuracy", "linear_accuracy")


def score_images(spark: SparkSession, images: DataFrame, model_path: str, batch_size: int = 64) -> DataFrame:
    """Score every valid image with a saved digit model, linear or network, in batches, as ``struct<class: bigint>``."""
    ship_package(spark)
    if DefaultParamsReader.loadMetadata(model_path, spark)["class"].endswith("MultilayerPerceptronClassificationModel"):
        network = MultilayerPerceptronClassificationModel.load(model_path)
        factory = network_scorer_factory(spark, list(network.getLayers()), network.weights.toArray(), 1 / LARGEST_PIXEL)
    else:
        model = LogisticRegressionModel.load(model_path)
        factory = linear_scorer_factory(spark, model.coefficientMatrix.toArray(), model.interceptVector.toArray())
    predict = batch_classifier(factory, batch_size)
    valid = images.where(is_valid_image(F.col("image")))
    return valid.select("image_id", "label", predict(F.col("image")).alias("prediction"))


def image_batch_inference(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and save the digit model (when no path is given), then score every valid image in batches of 64."""
    images = read_table(spark, tables_dir, "digit_images")
    if model_path is None:
        model_path = new_work_path(spark, "digit-model")
        model, _, _ = train_digit_classifier(images)
        model.write().save(model_path)
    return score_images(spark, images, model_path)
