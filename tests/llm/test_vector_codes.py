"""Vector codes against a full search in every round."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from ledgerline.llm import vector_codes


def searched(rows, parts, entries, rounds, scale=1024):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[math.floor(scale * x) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].copy()

    def nearest():
        distances = ((points[:, None] - books[None]) ** 2).sum(3)  # (vectors, entries, parts)
        return distances.argmin(1), distances.min(1).sum(1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for k in range(len(books)):
                own = points[codes[:, p] == k, p]
                if len(own):
                    books[k, p] = own.sum(0) // len(own)
    codes, error = nearest()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    by_label = Counter()
    for r, e in zip(kept, error.tolist()):
        by_label[r[2]] += e
    return sorted((r[0], "".join(f"{x:02x}" for x in c), e, by_label[r[2]], digest) for r, c, e in zip(kept, codes.tolist(), error.tolist()))


def found(vectors, **given):
    codes = vector_codes.with_group_error(vector_codes.encoded(vectors, carry=("label",), **given), "label")
    return sorted(tuple(r) for r in codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect())


def test_codes_equal_a_full_search(spark):
    rng = random.Random(9)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    near = lambda: [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]
    rows = [(i, near(), rng.choice([0, 0, 0, 1, None])) for i in range(600)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(200)]  # one vector many times
    rows += [(2000, None, 0), (2001, [], 0), (2002, [None] * 8, 0), (2003, [math.nan] * 8, 0), (2004, [math.inf] + [0.0] * 7, 0), (2005, [50000.0] * 8, 3)]
    rng.shuffle(rows)
    schema = "vec_id long, embedding array<float>, label int"
    vectors = spark.createDataFrame(rows, schema)
    exact = [tuple(r) for r in vectors.collect()]  # as single-precision numbers
    assert found(vectors, entries=40) == searched(exact, 4, 40, 4)
    assert found(vectors, parts=2, entries=256, rounds=6) == searched(exact, 2, 256, 6)
    few = [r for r in exact if r[0] < 10]
    assert found(spark.createDataFrame(few, schema)) == searched(few, 4, 256, 4)
    assert found(vectors.limit(0)) == []
    odd_lengths = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, [1.0], 0)], schema)
    assert [(r[0], r[1], r[2]) for r in found(odd_lengths)] == [(1, "00000000", 0), (2, "00000000", 0)]


def test_bounds_spare_most_searches():
    rng = np.random.default_rng(1)
    middles = rng.integers(-4000, 4000, (32, 16))
    points = middles[rng.integers(0, 32, 5000)] + rng.integers(-300, 300, (5000, 16))
    history, bounds, searches = points[None, :32].copy(), vector_codes.Bounds.unknown(5000), []
    for _ in range(6):
        searches.append(bounds.update(points, history))
        assert (bounds.nearest == vector_codes.squared(points, history[-1]).argmin(1)).all()
        middle = [points[bounds.nearest == k].sum(0) // max((bounds.nearest == k).sum(), 1) for k in range(32)]
        history = np.concatenate([history, np.array(middle)[None]])
    assert searches[0] == 5000 and searches[-1] < 1500
