"""Streaming sinks and the readers that resolve their final results.

* ``start_append``: the Parquet file sink.  Its commit log makes output
  exactly-once across restarts; append-only streams use it directly.
* ``BatchFolders``: a ``foreachBatch`` writer for several outputs per batch
  (results and rejects) and for update- or complete-mode aggregates.  Each
  output of batch ``n`` is written to ``<output>/<name>/batch_id=<n>`` with
  overwrite, so a batch retried after a failure replaces its own files and
  never duplicates them.
* ``CarriedBatches``: the same, for streams that remember rows from batch to
  batch, such as notices that wait for their object.
* Readers: ``read_appended`` (all batches), ``read_latest_per_key`` (update
  mode: newest row of each key), ``read_latest_batch`` (complete mode).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.topics import path_exists

AVAILABLE_NOW = {"availableNow": True}


def start_append(df: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start an append-mode query into the Parquet file sink (exactly-once via its commit log)."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", output_path)
              .option("checkpointLocation", checkpoint_path).trigger(**(trigger or AVAILABLE_NOW)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


class BatchFolders:
    """``foreachBatch`` writer: each named output of each batch goes to its own batch folder."""

    def __init__(self, output_path: str, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
        """``prepare`` runs once per batch, before its outputs are built."""
        self.output_path = output_path
        self.outputs = outputs
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, build in self.outputs.items():
                build(batch).write.mode("overwrite").parquet(f"{self.output_path}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def start(self, df: DataFrame, checkpoint_path: str, output_mode: str = "append",
              trigger: dict | None = None) -> StreamingQuery:
        return (df.writeStream.outputMode(output_mode).foreachBatch(self)
                .option("checkpointLocation", checkpoint_path).trigger(**(trigger or AVAILABLE_NOW)).start())


class CarriedBatches:
    """``foreachBatch`` writer whose batches hand tables on to the next batch.

    ``step(batch, carried)`` yields names and tables to write, each to its own batch
    folder.  Those named in ``carried`` (with their schemas) come back to the next
    step, so what a stream must remember is a table of its own, as long as the step
    keeps it.  A retried batch reads what the batch before it left and replaces its
    own folders, so it changes nothing.
    """

    def __init__(self, output_path: str, step: Callable[[DataFrame, dict[str, DataFrame]], Iterator[tuple[str, DataFrame]]],
                 carried: dict[str, str]):
        self.output_path = output_path
        self.step = step
        self.carried = carried

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = {name: spark.createDataFrame([], schema) if batch_id == 0
                  else spark.read.schema(schema).parquet(f"{self.output_path}/{name}/batch_id={batch_id - 1}")
                  for name, schema in self.carried.items()}
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, table in self.step(batch, before):
                table.write.mode("overwrite").parquet(f"{self.output_path}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def start(self, df: DataFrame, checkpoint_path: str, output_mode: str = "append",
              trigger: dict | None = None) -> StreamingQuery:
        return (df.writeStream.outputMode(output_mode).foreachBatch(self)
                .option("checkpointLocation", checkpoint_path).trigger(**(trigger or AVAILABLE_NOW)).start())


def run_until(query: StreamingQuery, seconds: float) -> bool:
    """Let a query run for at most ``seconds``, then stop it; True when it had consumed everything by then."""
    drained = query.awaitTermination(seconds)
    if not drained:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return drained


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query that stops by itself (availableNow); raise its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def stop_after_batch(query: StreamingQuery, poll_seconds: float = 0.5) -> StreamingQuery:
    """Run a timed-trigger query until its first batch is done, then stop it.

    What a rate limit leaves in the source is for the next run from the same
    checkpoint, which need not wait for the interval.
    """
    while query.isActive and query.lastProgress is None and query.exception() is None:
        time.sleep(poll_seconds)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def _empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Every row of every batch folder (or of a file sink)."""
    none = _empty(spark, schema)
    return spark.read.parquet(path).select(*none.columns) if path_exists(spark, path) else none


def read_latest_per_key(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """For update-mode output: the row of each key from the newest batch that wrote it."""
    if not path_exists(spark, path):
        return _empty(spark, schema)
    rows = spark.read.parquet(path)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return rows.withColumn("_n", newest).where(F.col("_n") == 1).select(*schema.fieldNames())


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The batch ids written under ``path`` (folder names ``batch_id=<n>``), from a directory listing."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def read_latest_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """For complete-mode output: the rows of the newest batch only, found from the folder listing."""
    ids = batch_ids(spark, path)
    if not ids:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={max(ids)}").select(*schema.fieldNames())
