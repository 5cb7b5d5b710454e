"""Raw documents to packed token rows: the corpus operators in the order a training run needs them.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; all but the last return
documents with the columns they came with. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, mixing, packing, simhash
from ledgerline.llm.shared import stored, text_of
from ledgerline.session import checkpoint_dir, new_run_id

MIN_LANGUAGE_SCORE = 0.5
# A text's letters may be so many times as surprising as those of the middle labelled document of its language.
MAX_SURPRISE = 2.25


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no known language: no letters, no language ahead of the others, or letters that none makes likely."""
    found = stored(language_id.identified_languages(docs, docs, id_col=docs.columns[0], carry=tuple(docs.columns[1:]), pred_col="_lang_pred",
                                                    score_col="_lang_score", fit_col="_lang_fit"), "identified")
    known = F.col("_lang_pred") != language_id.UNDETERMINED
    # Counts of rounded values are few, however many documents have them.
    fits = found.filter(known & F.col("lang").isNotNull()).groupBy("_lang_pred", F.round("_lang_fit", 3).alias("fit")).count()
    typical = fits.groupBy("_lang_pred").agg(F.percentile("fit", 0.5, F.col("count")).alias("fit")).collect()
    least = F.lit(None).cast("double")
    for row in typical:
        least = F.when(F.col("_lang_pred") == row["_lang_pred"], MAX_SURPRISE * row["fit"]).otherwise(least)
    fits = F.coalesce(F.col("_lang_fit") >= least, F.lit(True))  # a language without a typical document sets no limit
    return found.filter(known & (F.col("_lang_score") >= MIN_LANGUAGE_SCORE) & fits).select(docs.columns)


def near_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id; one without an id only if none has one."""
    folder = f"{checkpoint_dir(spark)}/numbered-{new_run_id()}"  # stored, as row numbers can differ when they are made again
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicates(numbered.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")), id_col="_key",
                                     shingle_words=4, max_bits=4)
    first = groups.filter(F.col("_key._row") == F.col("component_id._row")).select("_key._row")
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.withColumn("_text_key", F.xxhash64(text_of("text")))
    leaks = decontamination.benchmark_passages(keyed, spark.read.parquet(f"{source_dir}/benchmark.parquet"), id_col="_text_key")
    return keyed.join(leaks.select("_text_key").distinct(), "_text_key", "left_anti").select(docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.mixed(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(text_of("text"))}).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in packed rows, with the documents that fill them."""
    return packing.packed_rows(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", near_distinct),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed_to_targets),
    ("token packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
