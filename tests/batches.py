"""Tables cut into files that arrive one after the other, for streams of several batches."""

from pyspark.sql import Window
from pyspark.sql import functions as F


def append_in_order(df, time, folder, files):
    """Writes the rows as files that follow each other in time."""
    place = F.ntile(files).over(Window.orderBy(time))
    numbered = df.withColumn("_file", place).persist()
    for k in range(1, files + 1):
        numbered.where(F.col("_file") == k).drop("_file").coalesce(1).write.mode("append").parquet(folder)
    numbered.unpersist()
