"""Message topics and other tables read as batches or as streams.

A topic here is a table of records (``record_offset``, ``topic``,
``partition_id``, ``message_id``, ``record_key``, ``record_value``,
``publish_time``, ``event_time``).  As a stream it is a folder of Parquet
files picked up as they arrive; ``read_kafka_stream`` maps a Kafka topic to
the same columns for deployments with the Kafka connector (not exercised by
the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.tables import read_table, table_path


#: No file is too old for a stream; Spark's own limit is a week.
ANY_AGE = "36500d"
#: Bytes of new files in one micro-batch, so that a long backlog is not taken as one batch.
BATCH_BYTES = 64 << 30


def path_is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a directory, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_topic(spark: SparkSession, tables_dir: str | None, table: str = "topic_records") -> DataFrame:
    """The topic-record table read as a batch."""
    return read_table(spark, tables_dir, table)


def stream_folder(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None,
                  glob: str | None = None, max_file_age: str = ANY_AGE, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared schema.

    A micro-batch takes ``max_files_per_trigger`` files if given, else files of
    ``max_bytes_per_trigger`` bytes together and at least one.
    Files older than ``max_file_age`` next to the newest one seen are skipped; by
    default none are, so late copies of old files are read after a restart too.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a folder of tables as a stream: a folder of part files, or one file in the folder."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if path_is_directory(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    return stream_folder(spark, tables_dir, schema, max_files_per_trigger, glob=f"{name}.parquet")


def read_kafka_stream(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """A Kafka subscription mapped to topic-record columns; event time comes from an ``event_time`` header."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting).option("includeHeaders", "true").load())
    event_header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit("event_time"))
    return raw.select(
        F.col("offset").alias("record_offset"), "topic", F.col("partition").alias("partition_id"),
        F.coalesce(F.col("key").cast("string"), F.concat_ws("-", "topic", "partition", "offset")).alias("message_id"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"), F.col("timestamp").alias("publish_time"),
        F.get(event_header, 0)["value"].cast("string").cast("timestamp").alias("event_time"))
