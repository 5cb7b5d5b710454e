"""Relational building blocks: per-group picks, dense grids, set operations, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tables at most this large (by the optimizer's size estimate) may be broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, without running it."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is under the limit; otherwise leave the
    join strategy to the planner and AQE (sort-merge or shuffled hash)."""
    try:
        small = estimated_bytes(df) <= limit_bytes
    except Exception:
        small = False
    return F.broadcast(df) if small else df


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first by ``order`` (make the order total for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", ties: bool = True) -> DataFrame:
    """Rows ranked ``<= n`` within each group. With ``ties`` equal values share a rank (competition
    rank), so a group can return more than n rows; otherwise ranks are 1..n without gaps.
    Spark plans the rank filter as a per-partition group limit before the shuffle-side window."""
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).filter(F.col(rank_col) <= n)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def month_spine(df: DataFrame, date_col: str, out_col: str = "month") -> DataFrame:
    """Every first-of-month from the earliest to the latest month of ``date_col`` (one small row per month)."""
    bounds = df.agg(F.min(F.trunc(F.col(date_col), "month")).alias("lo"),
                    F.max(F.trunc(F.col(date_col), "month")).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(out_col))


def dense_grid(spine: DataFrame, items: DataFrame, facts: DataFrame, keys: Sequence[str],
               fill: dict[str, object]) -> DataFrame:
    """Every spine value with every item, left-joined to facts on all keys and zero-filled.
    Both grid inputs are small dimensions (months, companies); the facts are pre-aggregated."""
    grid = spine.crossJoin(F.broadcast(items))
    out = grid.join(facts, list(keys), "left")
    return out.fillna(fill) if fill else out
