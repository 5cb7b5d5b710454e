"""The operators applied to whole tables of a folder, with their production parameters.

Each function takes (spark, source_dir), reads ``<source_dir>/<table>.parquet`` and returns its
result in full, with digests of the texts where the texts themselves would only repeat the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (collocations, decontamination, exact_dedup, html_text, language_id, mixing, ngram_lm, packing, secrets, sharding,
                            simhash, toxicity, vector_codes)
from ledgerline.llm.shared import ascii_lower, text_of

SHARDS = 24
HELD_OUT_TENTH, HELD_OUT_QUARTER = 0, 2


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def id_remainder(parts: int) -> Column:
    """The remainder of the CRC-32 of the id as text, which splits documents for training and testing."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return decontamination.benchmark_passages(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def document_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard and place in it; shards have near equal bytes."""
    text = text_of("text")
    records = documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_records(records, ["doc_id", "text_crc32", "size"], "size", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token ids in packed rows."""
    return packing.packed_rows(documents(spark, source_dir))


def document_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document under a model trained on nine tenths of them."""
    docs = documents(spark, source_dir).select("doc_id", "text", (id_remainder(10) == HELD_OUT_TENTH).alias("held_out"))
    return ngram_lm.scored_texts(docs, ngram_lm.train(docs.filter("NOT held_out")), carry=("doc_id", "held_out"))


def document_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.found_secrets(documents(spark, source_dir))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), count("random"))


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extracted_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones of three quarters."""
    docs = documents(spark, source_dir).select("doc_id", "text", "lang", (id_remainder(4) == HELD_OUT_QUARTER).alias("held_out"))
    found = language_id.identified_languages(docs, docs.filter("NOT held_out"), carry=("held_out",))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stands for each document's text."""
    docs = documents(spark, source_dir).select("doc_id", "text", F.sha2(ascii_lower(text_of("text")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs, carry=["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(documents(spark, source_dir), shingle_words=4, max_bits=4)


def mixed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics meet their target weights."""
    docs = documents(spark, source_dir).withColumn("topic", mixing.topic_of(text_of("text")))
    taken = mixing.mixed(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("topic")})
    return taken.select("doc_id", "source", "lang", "topic", mixing.words_in(text_of("text")).cast("long").alias("n_tokens"),
                        F.col("_probability").alias("probability"))


def document_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones of three quarters."""
    held_out = id_remainder(4) == HELD_OUT_QUARTER
    docs = documents(spark, source_dir).withColumn("held_out", held_out)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out)
    scores = toxicity.toxicity_scores(docs, labels, carry=("held_out",))
    return scores.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations.phrases(documents(spark, source_dir))


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as four codebook indexes, with its error and that of its label."""
    codes = vector_codes.encoded(spark.read.parquet(f"{source_dir}/embeddings.parquet"), carry=("label",))
    return vector_codes.with_group_error(codes, "label").select("vec_id", "code", "error", "label_error", "codebooks_sha256")
