"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from ledgerline.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, max_words, min_count, top, covered=50):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for k in range(1, max_words + 1):
                found[lang or "und"].update(" ".join(own[i:i + k]) for i in range(len(own) - k + 1))
    for lang, counts in found.items():
        longer, ranked = Counter(), []
        candidates = {tuple(p.split(" ")): a for p, a in counts.items() if a >= min_count and " " in p}
        for own, a in candidates.items():
            for k in range(2, len(own)):
                for i in range(len(own) - k + 1):
                    longer[own[i:i + k]] = max(longer[own[i:i + k]], a)
        for own, a in candidates.items():
            if longer[own] and 100 * longer[own] >= covered * a:
                continue
            cuts = [(counts[" ".join(own[:k])], counts[" ".join(own[k:])]) for k in range(1, len(own))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(own).encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "York", "city", "hall", "é", "of", "the", "x" * 300, "don't", " ", "-"]
    line = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "!?"]) for _ in range(n))
    shared = line(200)
    rows = [(rng.choice(["en", "de", None]), rng.choice([line(rng.randint(0, 60)), shared, f"{line(5)} {shared}"])) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", " , . "), ("fr", "a a " * 3000), ("es", "one"), ("es", line(40_000))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for max_words, min_count, top in ((3, 10, 2000), (4, 3, 15), (2, 10, 50)):
        found = collocations.phrases(docs, max_words=max_words, min_count=min_count, top=top)
        assert rows_of(found) == sorted(counted(rows, max_words, min_count, top))
    assert collocations.phrases(docs.limit(0)).count() == 0


def test_phrases_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    want = counted([(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()], 3, 10, 2000)
    assert rows_of(collocations.phrases(docs)) == sorted(want)


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    text = "one two three four. " * 40 + "a" * 500
    blocks = list(collocations.blocks_of(text))
    assert "".join(blocks) == text and len(blocks) > 5 and all(b[-1] in ".a" for b in blocks)


def test_equal_passages_share_chunks():
    rng = random.Random(4)
    passage = " ".join(f"w{rng.randint(0, 500)}" for _ in range(2000))
    chunks, owner = collocations.chunks_of([f"x y z {passage}", f"{passage} q"], 2)
    first, second = ({c for c, o in zip(chunks, owner) if o == i} for i in (0, 1))
    assert len(first & second) > 0.9 * len(first)
