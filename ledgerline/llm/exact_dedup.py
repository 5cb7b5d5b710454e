"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by the hash of a prefix, and only those that still share a
group are read and hashed in full. Letters A-Z count as a-z; nothing else is normalised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import ascii_lower, cut, small_side, text_of

PREFIX_CHARS = 128


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per input row: the id, the ``carry`` columns, keep_id (the largest id among rows of
    equal text), group_size and kept.

    Null text counts as empty. Rows repeated with the same id share a keep_id and are all marked
    kept; a row without an id is kept only if no row of its group has one. An empty table gives no
    rows. Other columns of the input are ignored unless carried.

    The length and prefix groups are counted in one pass, since both come from the same column.
    Their sizes are combined before the shuffle, so a text that fills a third of the table costs
    one row per task. Of the texts themselves only those of surviving groups are hashed in full.
    """
    text = text_of(text_col)
    read = docs.select(F.col(id_col).alias("_id"), *(F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)),
                       F.octet_length(text).alias("_length"),
                       F.xxhash64(ascii_lower(F.substring(text, 1, prefix_chars))).alias("_prefix"),
                       text.alias("_text"))
    keys = ["_length", "_prefix"]
    shared = small_side(cut(read.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1").select(*keys)))

    kept_cols = ["_id", *(f"_carry_{i}" for i in range(len(carry)))]
    alone = read.join(shared, keys, "left_anti").select(
        *kept_cols, F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    hashed = cut(read.join(shared, keys, "left_semi").select(
        *kept_cols, F.sha2(ascii_lower(F.col("_text")), 256).alias("_full")))
    # Stored, so that a group of many copies can be split in the join.
    groups = small_side(cut(hashed.groupBy("_full").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))))
    together = hashed.join(groups, "_full").select(*kept_cols, "keep_id", "group_size")
    return alone.unionByName(together).select(
        F.col("_id").alias(id_col), *(F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)),
        "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"))
