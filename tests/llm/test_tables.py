"""Sharding and mixing, and the pipeline's stages on odd rows."""

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, sharding


@pytest.mark.parametrize("rows", [[(i, i % 97 + 1) for i in range(6000)], [(7, 10)] * 3000 + [(None, 5), (8, 900)], []])
def test_shards_are_even_and_gapless(spark, rows):
    placed = sharding.shard_records(spark.createDataFrame(rows, "doc_id long, size long"), ["doc_id", "size"], "size", 6).collect()
    assert sorted(((r["doc_id"], r["size"]) for r in placed), key=str) == sorted(rows, key=str)
    held = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(6)]
    assert not rows or max(held) - min(held) <= max(r[1] for r in rows)
    for s in range(6):
        own = sorted(r["slot"] for r in placed if r["shard"] == s)
        assert own == list(range(len(own)))


def test_rebalancing_moves_few_slots():
    sizes = {s: 1000 + s % 7 for s in range(600)}
    first = sharding.balanced_map(sizes, 10, 600)
    assert sharding.rebalanced_map(first, sizes, 10) == first
    grown = sharding.rebalanced_map(first, sizes, 11)
    moved = [s for s in first if first[s] != grown[s]]
    assert len(moved) <= 60 and sum(grown[s] == 10 for s in moved) > 50
    assert set(sharding.rebalanced_map(grown, sizes, 9).values()) == set(range(9))


def test_mixing_meets_targets(spark):
    rows = [(i, "a b c d", "web" if i % 10 else None, "en" if i % 3 else "de", 5) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, weight int")
    targets = spark.createDataFrame([("source", "=web", 0.8), ("source", "null", 0.2), ("lang", "=en", 0.5), ("lang", "=de", 0.5)],
                                    "dimension string, value string, share double")
    taken = mixing.mixed(docs, {"source": F.col("source"), "lang": F.col("lang")}, targets, kept_share=0.4)
    n, no_source, german = taken.agg(F.count("*"), F.avg(F.col("source").isNull().cast("int")), F.avg((F.col("lang") == "de").cast("int"))).first()
    assert abs(n / 20000 - 0.4) < 0.02 and abs(no_source - 0.2) < 0.02 and abs(german - 0.5) < 0.02
    assert taken.columns == [*docs.columns, "_probability"]
    assert mixing.mixed(docs.limit(0), {"lang": F.col("lang")}).count() == 0


def test_pipeline_stages_keep_columns_and_clean_rows(spark, sf_small):
    from corpus_pipeline import STAGES

    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("score", F.lit(1))
    text = docs.filter("lang = 'en'").first()["text"]
    odd = spark.createDataFrame([(None, None, None, None, None, 1), (900001, text, None, None, 3, 1), (900001, text, None, None, 3, 1)], docs.schema)
    docs = docs.unionByName(odd)
    for name, stage in STAGES[:-1]:
        before, columns = docs.count(), docs.columns
        docs = stage(spark, docs, sf_small).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
    packed = STAGES[-1][1](spark, docs, sf_small)
    assert set(packed.select(F.explode("doc_ids")).distinct().toPandas().iloc[:, 0].dropna()) == {r[0] for r in docs.select("doc_id").collect() if r[0] is not None}
