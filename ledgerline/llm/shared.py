"""Small helpers of the corpus operators: text columns, lineage cuts and bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir, new_run_id

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 200_000


def text_of(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, UPPER, LOWER)


def cut(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that what follows never recomputes them."""
    spark = df.sparkSession
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the shared checkpoint folder, for tables that are read more than once."""
    folder = f"{checkpoint_dir(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if the rows, which must be stored and narrow, number at most ``limit``;
    beyond that the join shuffles both sides."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
