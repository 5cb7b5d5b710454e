"""Mixing sources to target weights by iterative proportional fitting, with built-in functions only.

Token weights are counted per cell (one combination of source, language, topic), the cells are
raked until every marginal meets its target, and documents are sampled with their cell's share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import BROADCAST_ROWS, cut, small_side, text_of

KEPT_SHARE, TARGET_POWER = 0.6, 0.8
TOLERANCE, MOST_SWEEPS, SWEEPS_A_JOB = 0.002, 30, 5
# Topics by the first pattern a text matches; all other texts are "general".
TOPICS = {
    "legal": r"(?i)\b(licen[cs]e|copyright|warranty|liability)\b",
    "technical": r"(?i)\b(password|token|api_?key|https?://)",
    "contact": r"[\w.]@[\w.]",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    return F.coalesce(*(F.when(text.rlike(pattern), F.lit(topic)) for topic, pattern in topics.items()), F.lit("general"))


def words_in(text: Column) -> Column:
    """Tokens of a text, counted as its spaces and line ends plus one."""
    return F.length(text) - F.length(F.translate(text, " \n", "")) + 1


def tempered_targets(cells: DataFrame, dimensions: list[str], power: float = TARGET_POWER) -> DataFrame:
    """(dimension, value, share): each marginal's own shares raised to ``power``, which lifts the rare ones."""
    marginals = None
    for name in dimensions:
        own = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("available"), F.lit(power)).alias("share"))
        own = own.withColumn("dimension", F.lit(name))
        marginals = own if marginals is None else marginals.unionByName(own)
    return marginals.select("dimension", "value", "share")


def raked(cells: DataFrame, dimensions: list[str], targets: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Cells (dimensions, available) with ``weight``: tokens to take, in total ``kept_share`` of what there is.

    Each sweep scales the weights to one marginal after another, never above what a cell has. Raking
    ends when a sweep moves no cell by more than ``TOLERANCE`` of its tokens: all marginals then
    meet their targets, but for values that have too few tokens and are taken whole. Values without
    a target get no weight. Cells that fit one partition are kept in one, so sweeps need no shuffle.
    """
    total = cells.agg(F.sum("available")).first()[0] or 0
    now = cells.withColumn("weight", F.col("available") * kept_share)
    for name in dimensions:
        own = cells.select(name).distinct().join(targets.filter(F.col("dimension") == name).select(F.col("value").alias(name), "share"), name)
        scale = own.agg(F.sum("share")).first()[0] or 1
        now = now.join(own.select(name, (F.col("share") / scale * kept_share * total).alias(f"_wanted{name}")), name, "left")
    now = cut(now.fillna(0.0, [f"_wanted{name}" for name in dimensions]))
    few = now.count() <= BROADCAST_ROWS
    for _ in range(MOST_SWEEPS // SWEEPS_A_JOB):
        now = now.coalesce(1) if few else now
        for _ in range(SWEEPS_A_JOB):
            now = now.withColumn("_before", F.col("weight"))
            for name in dimensions:
                held = F.greatest(F.sum("weight").over(Window.partitionBy(name)), F.lit(1e-9))
                now = now.withColumn("weight", F.least("available", F.col("weight") * F.col(f"_wanted{name}") / held))
        now = cut(now)
        if (now.agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.col("available"))).first()[0] or 0) <= TOLERANCE:
            break
    return now.select(*dimensions, "available", "weight")


def mixed(docs: DataFrame, dimensions: dict[str, Column], targets: DataFrame | None = None, id_col: str = "doc_id",
          text_col: str = "text", kept_share: float = KEPT_SHARE, seed: int = 17) -> DataFrame:
    """The sampled rows with all their columns and ``_probability``, the share of their cell that is taken.

    ``targets`` (dimension, value, share) defaults to the corpus's own marginals, tempered. A null in
    a dimension is a value of its own, named ``null`` in targets; other values are named ``=value``.
    A row is taken or left by the hash of its id and text, so a rerun takes the same rows and
    repeated rows share their fate. An empty table gives no rows.
    """
    names = [f"_dim_{name}" for name in dimensions]
    text = text_of(text_col)
    labelled = docs.select("*", *(F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null")).alias(f"_dim_{name}")
                                  for name, value in dimensions.items()))
    cells = cut(labelled.groupBy(*names).agg(F.sum(words_in(text)).cast("double").alias("available")))
    own_targets = tempered_targets(cells, names) if targets is None else targets.withColumn("dimension", F.concat(F.lit("_dim_"), "dimension"))
    shares = raked(cells, names, own_targets, kept_share).select(*names, (F.col("weight") / F.col("available")).alias("_probability"))
    draw = F.pmod(F.xxhash64(F.col(id_col), text, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(small_side(cut(shares)), names).filter(draw < F.col("_probability")).drop(*names)
