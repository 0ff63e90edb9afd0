"""End to end: CSV objects -> published messages -> topic records -> streamed parse and scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.jobs import models, records, streams
from quarry.operators import records as rec
from quarry.sources.topics import stream_folder
from quarry.streaming import flows
from quarry.streaming.sinks import read_appended, run_to_end


def test_published_flowers_are_parsed_and_scored(spark, sf01, scratch):
    model_path = f"{scratch}/model"
    models.flower_model_training(spark, sf01, model_path)
    messages = records.flower_record_publish(spark, sf01, topic_path=f"{scratch}/topic")
    # The broker's log assigns offsets in publish order.
    order = Window.orderBy("object_path", "line_number")
    log = messages.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("record_offset"),
        F.lit(rec.FLOWER_TOPIC).alias("topic"),
        F.col("value").alias("record_value"))
    log.write.parquet(f"{scratch}/log")
    source = stream_folder(spark, f"{scratch}/log", log.schema)
    run_to_end(flows.score_flowers(source, PipelineModel.load(model_path), f"{scratch}/out", f"{scratch}/ck"))
    predictions = read_appended(spark, f"{scratch}/out/predictions", streams.PREDICTED_CLASS_SCHEMA)
    rejects = read_appended(spark, f"{scratch}/out/rejects", rec.rejected_flowers(rec.parse_flower_records(log)).schema)
    assert predictions.count() + rejects.count() == messages.count()
    headers = messages.where(F.col("val") == rec.FLOWER_HEADER).count()
    assert headers > 0
    assert rejects.where(F.col("record_value").contains(rec.FLOWER_HEADER)).count() == headers
    body = messages.where(F.col("val") != rec.FLOWER_HEADER)
    joined = predictions.join(log, "record_offset").join(
        body.select(F.col("value").alias("record_value"), "val"), "record_value")
    truth = joined.select("predicted_class", F.split("val", ",").getItem(4).alias("classn"))
    hit = truth.agg(F.avg((F.col("predicted_class") == F.col("classn")).cast("double"))).first()[0]
    assert hit > 0.5
