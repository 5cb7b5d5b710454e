"""Delimited text files read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType, header: bool = True,
             mode: str = "FAILFAST") -> DataFrame:
    """Comma-separated files with one header line and optional double quotes, columns bound by
    position to ``schema``; compressed files (gzip, bzip2, ...) are read by their extension. With
    the default mode a row that does not fit the schema fails the read."""
    return (spark.read.schema(schema).option("header", header).option("quote", '"').option("escape", '"')
            .option("mode", mode).option("enforceSchema", True).csv(path))
