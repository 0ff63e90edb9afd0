"""CSV files: with a header and inferred or declared types, or headerless with a declared schema.

Declaring the schema avoids the extra pass that inference makes over the
files.  Column names with spaces (``Summons Number``) are turned into
snake-case names so the rest of the library can address them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def snake_case(name: str) -> str:
    """A column name with spaces and punctuation turned into lower snake case."""
    return re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             rename: bool = True) -> DataFrame:
    """CSV files as a DataFrame; types are inferred when no schema is given."""
    reader = spark.read.option("header", str(header).lower())
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.toDF(*[snake_case(c) for c in df.columns]) if rename else df
