"""Benchmark decontamination: find benchmark items inside documents, whole or lightly edited.

Windows as long as an item get a SimHash fingerprint, a multi-index over blocks of the
fingerprint's bits names every item within the search radius, and the weighted shingle similarity
of window and item decides. Windows are only built where a match is possible at all: a window as
similar as asked for has at least that share of its shingles in the benchmark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import text_of

SHINGLE_WORDS, MIN_SIMILARITY = 5, 0.8
# Bits in which a window may differ from an item; a similarity of 0.8 differs in about 10 of 64.
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
# Benchmark text searched for at once; the index in every task takes about 200 bytes for each. A larger
# benchmark takes several passes over the documents.
PASS_BYTES = 512 << 10
WINDOWS_AT_ONCE = 10_000
WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """Lower-case words; punctuation and white space between them don't count."""
    return WORD.findall(text.lower())


def shingles(words: list[str], size: int) -> list[str]:
    joined = " ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    return [joined[a:b] for a, b in zip([0, *(e + 1 for e in ends[:-1])], ends[size - 1:])]


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle's weight is the number of times it occurs."""
    both = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return both / (sum(a.values()) + sum(b.values()) - both)


def votes(own: list[str]) -> np.ndarray:
    """+1 or -1 of each shingle for each bit of a fingerprint."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in own], "<u8")
    return 2 * np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.int32) - 1


def simhash(summed: np.ndarray) -> np.ndarray:
    """Fingerprints from the summed votes of their shingles, one row each."""
    return np.packbits(summed > 0, axis=1, bitorder="little").view("<u8")[:, 0]


class HammingIndex:
    """Fingerprints by each of their blocks. Two fingerprints within ``RADIUS`` bits differ by at most
    ``RADIUS // BLOCKS`` in some block, so listing every item under all block values up to that
    distance from its own misses none."""

    FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], np.uint16)

    def __init__(self, prints: np.ndarray):
        self.prints, self.blocks = prints, []
        for b in range(BLOCKS):
            values = (self._block(prints, b)[:, None] ^ self.FLIPS).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << BLOCK_BITS))])
            self.blocks.append((starts, (order // len(self.FLIPS)).astype(np.int32)))

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(BLOCK_BITS * b)).astype(np.uint16)

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``prints``, item) within the radius."""
        pairs = []
        for b, (starts, items) in enumerate(self.blocks):
            value = self._block(prints, b).astype(np.int64)
            many = starts[value + 1] - starts[value]
            asked = np.repeat(np.arange(len(prints)), many)
            item = items[np.arange(len(asked)) + np.repeat(starts[value] - (np.cumsum(many) - many), many)]
            near = np.bitwise_count(prints[asked] ^ self.prints[item]) <= RADIUS
            pairs.append(asked[near] * len(self.prints) + item[near])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.prints), 1))


class Benchmark:
    """Items to search for, ready to be matched against one document after another."""

    def __init__(self, items: list[tuple[int, str]], min_similarity: float = MIN_SIMILARITY):
        self.min_similarity, self.groups = min_similarity, {}
        texts = [(i, words_of(t)) for i, t in items]
        for size in range(1, SHINGLE_WORDS + 1):  # an item of fewer words is one shingle
            own = [(i, w) for i, w in texts if w and min(len(w), SHINGLE_WORDS) == size]
            if own:
                weights = [Counter(shingles(w, size)) for _, w in own]
                self.groups[size] = ([i for i, _ in own], weights, {s for c in weights for s in c},
                                     np.array([len(w) - size + 1 for _, w in own]),
                                     HammingIndex(np.concatenate([simhash(votes(shingles(w, size)).sum(0, keepdims=True)) for _, w in own])))

    def matches(self, text: str) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window of every item found in the text."""
        words = words_of(text)
        for size, (ids, weights, known, lengths, index) in self.groups.items():
            if len(words) < size:
                continue
            own = shingles(words, size)
            hits = np.fromiter(map(known.__contains__, own), np.int32, len(own))
            if not hits.any():
                continue
            total, starts, ends = np.concatenate([[0], np.cumsum(hits)]), [], []
            for n in np.unique(np.minimum(lengths, len(own))):
                start = np.flatnonzero(total[n:] - total[:-n] >= self.min_similarity * n)
                starts.append(start)
                ends.append(start + n)
            start, end = np.concatenate(starts), np.concatenate(ends)
            if not len(start):
                continue
            first, last, best = start.min(), end.max(), {}
            summed = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes(own[first:last]), 0, np.int32)])
            for at in range(0, len(start), WINDOWS_AT_ONCE):
                part = slice(at, at + WINDOWS_AT_ONCE)
                window, item = index.within(simhash(summed[end[part] - first] - summed[start[part] - first]))
                n = (end - start)[part][window]
                alike = np.minimum(n, lengths[item]) >= self.min_similarity * np.maximum(n, lengths[item])
                for w, i in zip((window[alike] + at).tolist(), item[alike].tolist()):
                    score = similarity(Counter(own[start[w]:end[w]]), weights[i])
                    if score >= self.min_similarity and score > best.get(i, (0,))[0]:
                        best[i] = (score, int(start[w]), int(end[w] - start[w]) + size - 1)
            yield from ((ids[i], *found) for i, found in sorted(best.items()))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row per document row and benchmark item found in it: the document's id, item_id, similarity,
    first_word and n_words of the best matching window.

    Null texts, texts without words and an empty benchmark match nothing; repeated rows are reported
    each. Documents are only read, never shuffled. The benchmark goes to every task in passes of at
    most ``pass_bytes`` (more only if one item is larger), so its size has no bound of its own.
    """
    read = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL").distinct()
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes
    schema = read.selectExpr(f"_id AS `{id_col}`", "0L AS item_id", "0D AS similarity", "0L AS first_word", "0L AS n_words").schema
    spark, found = docs.sparkSession, None
    for k in range(passes):
        own = [(r["item"], r["text"]) for r in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()]
        sent = spark.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            wanted = Benchmark(sent.value)
            for batch in batches:
                rows = [(at, *m) for at, text in enumerate(batch.column(1)) for m in wanted.matches(text.as_py())]
                at, item, score, first, n = zip(*rows) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(score, pa.float64()),
                     pa.array(first, pa.int64()), pa.array(n, pa.int64())], schema.names)

        part = read.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found
