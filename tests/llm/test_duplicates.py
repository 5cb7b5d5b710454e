"""Exact and near duplicates against brute force, on small and odd rows."""

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm import simhash
from ledgerline.llm.components import connected_components
from ledgerline.llm.exact_dedup import exact_duplicates

DOCS = "doc_id long, text string, keep_id string, component_id string"


def docs(spark, texts):
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def test_exact_duplicates_match_brute_force(spark):
    long = "word " * 20000
    texts = [(1, "Same text"), (2, "same TEXT"), (3, None), (4, ""), (5, "other"), (5, "other"), (6, "ÄB"), (7, "äB"), (8, long), (9, long.upper()),
             (10, long + "!"), (None, "same text")]
    norm = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    want = []
    for i, t in texts:
        own = [j for j, u in texts if norm(u) == norm(t)]
        keep = max(j for j in own if j is not None)
        want.append((i, keep, len(own), i == keep))
    got = [tuple(r) for r in exact_duplicates(docs(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_duplicates(docs(spark, [])).count() == 0


def plain_fingerprint(text, k):
    words = [w for w in (text or "").encode().lower().split()]
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_matches_its_definition():
    rng = random.Random(3)
    for n in (0, 1, 3, 4, 5, 60):
        text = " ".join(rng.choice(["One", "two", "drei", "çç"]) for _ in range(n))
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [(0, None), (1, " \n"), (2, "one two")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(6):
            base = base.copy()
            base[rng.randrange(400)] = rng.choice(words)
            texts.append((len(texts), " ".join(base)))
    texts += [(texts[-1]), (None, texts[-1][1])]
    prints = [plain_fingerprint(t, 4) for _, t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    want = []
    for (i, _), p, own in zip(texts, prints, label):
        want.append((i, f"{p:016x}", min(j for (j, _), x in zip(texts, label) if x == own and j is not None)))
    got = [tuple(r) for r in simhash.near_duplicates(docs(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({x[2] for x in want}) < len(texts) - 10
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


@pytest.mark.parametrize("parts", [2, 3, 5])
def test_probes_find_every_pair_in_the_radius(parts):
    rng = np.random.default_rng(parts)
    bits = rng.random((3000, 64)) < rng.random(64)
    probes = simhash.plan_probes(3000 * 10 ** parts, (bits.T.astype(float) @ bits) * 10 ** parts, 4)
    unsigned = [(m & (1 << 64) - 1, f & (1 << 64) - 1) for m, f in probes]
    for _ in range(2000):
        a = rng.integers(0, 1 << 63)
        b = int(a) ^ sum(1 << int(i) for i in rng.choice(64, 4, replace=False))
        assert any((int(a) & m) ^ f == b & m for m, f in unsigned)


def test_large_buckets_are_compared_in_slices(spark):
    """A chain of fingerprints one bit apart, in buckets far over the slice size, stays one component."""
    chain, value = [], 0
    for i in range(300):
        value ^= 1 << (i * 7 % 24)
        chain.append(value)
    prints = spark.createDataFrame([(p,) for p in set(chain)], "_print long")
    found = connected_components(simhash.near_links(prints, 1, bucket_rows=8)).collect()
    assert {r["node"] for r in found} == set(chain) and {r["component"] for r in found} == {min(chain)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert dict(connected_components(links).collect()) == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_one_document_of_each_group_stays_without_unique_ids(spark):
    from corpus_pipeline import near_distinct

    one, two, three = (" ".join(f"{w}{i * i % 97}" for i in range(60)) for w in ("a", "b", "c"))
    rows = [(None, one), (None, f"{one} "), (None, f" {one}"), (5, two), (5, f"{two} "), (None, three), (9, f"{three} "), (8, f" {three}")]
    kept = near_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"].strip()[0], r["doc_id"]) for r in kept) == [("a", None), ("b", 5), ("c", 8)]
