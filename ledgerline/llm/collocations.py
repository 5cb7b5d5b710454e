"""Phrases whose words go together, mined from a prefix-free parse of the corpus.

Texts are cut into chunks wherever the hash of a few words says so. Equal passages are therefore cut
alike and become one dictionary entry with a frequency, and phrases are counted inside distinct chunks
only, weighted by it. Neighbouring chunks overlap by one word less than the longest phrase has; a
phrase belongs to the chunk in which it starts before the overlap, so each is counted once.

Pairs of words are counted first, by hash. Only phrases made of pairs that may be frequent are then
counted as text, which leaves their counts exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored, text_of

MAX_WORDS, MIN_COUNT, TOP, COVERED_PERCENT = 3, 10, 2000, 50
CHUNK_WORDS = 24  # a chunk's usual length
BLOCK_BYTES, BLOCK_WORDS = 4 << 20, 1 << 20
# The filter of frequent pairs has about 16 bits for each, and never more than these 64 MB.
FILTER_BITS = 1 << 29
PAGE_BITS = 32_768  # bits in one value of Spark's bitmap functions
BREAK = re.compile(r"[.,;:!?\n-\r]")
UNDETERMINED = "und"

KIND = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_HASH = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def blocks_of(text: str) -> Iterator[str]:
    """The text, cut between pieces if it is very long."""
    at = 0
    while len(text) - at > BLOCK_BYTES and (cut := BREAK.search(text, at + BLOCK_BYTES)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


def chunks_of(texts: list[str], overlap: int) -> tuple[list[bytes], np.ndarray]:
    """The chunks of several texts and the number of the text each is from.

    Words are parted by a space, pieces by a line feed; a chunk that ends its text ends in a line feed."""
    data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
    kind = KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [], np.zeros(0, int)
    owner = np.searchsorted(np.cumsum([len(t.encode()) + 1 for t in texts]), starts, side="right")
    breaks = np.cumsum(kind == 2)[starts]
    data = LOWER[data]
    data[ends] = np.where(np.append(breaks[1:] > breaks[:-1], True), ord("\n"), ord(" "))
    keep = kind == 0
    keep[ends] = True
    words = data[keep].tobytes()
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data])])
    own = mixed(sums[ends] - sums[starts])
    window = own.copy()
    for i in range(1, overlap):
        window = mixed(window[:-1]) + own[i:]
    cuts = np.zeros(len(starts), bool)
    cuts[:len(window)] = (mixed(window) % np.uint64(CHUNK_WORDS) == 0) & (owner[:len(window)] == owner[len(own) - len(window):])
    first = np.append(True, owner[1:] != owner[:-1])
    begin = np.flatnonzero(cuts | first)
    following = np.append(begin[1:], len(starts))
    last = np.append(first[begin[1:]], True)
    stop = np.where(last, at[following], at[np.minimum(following + overlap, len(starts))] - 1)
    return [words[a:b] for a, b in zip(at[begin].tolist(), stop.tolist())], owner[begin]


def parse(docs: DataFrame, text_col: str, lang_col: str, overlap: int) -> DataFrame:
    """The dictionary: (lang, chunk, n) for every distinct chunk of a language's texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> pa.RecordBatch:
            chunks, owner = chunks_of(texts, overlap)
            return pa.RecordBatch.from_arrays([pa.array(langs).take(pa.array(owner)), pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "chunk"])

        langs, texts, size = [], [], 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                for block in blocks_of(text.as_py()):
                    langs.append(lang.as_py())
                    texts.append(block)
                    size += len(block)
                    if size > BLOCK_BYTES:
                        yield emit()
                        langs, texts, size = [], [], 0
        if texts:
            yield emit()

    read = docs.select(F.coalesce(F.col(lang_col), F.lit(UNDETERMINED)).alias("lang"), text_of(text_col).alias("text"))
    return read.mapInArrow(cut, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


class Words:
    """The words of many chunks: their places, numbers that are equal for equal words of one language, and weights."""

    def __init__(self, langs: list[str], chunks: list[bytes], weights: np.ndarray, overlap: int):
        self.text = b"\n".join([*chunks, b""])
        data = np.frombuffer(self.text, np.uint8)
        parted = (data == 32) | (data == 10)
        ends = np.flatnonzero(parted)
        starts = np.append(0, ends[:-1] + 1)
        real = ends > starts  # no word lies between the two line feeds that end a text
        self.starts, self.ends = starts[real], ends[real]
        lengths = np.array([len(c) + 1 for c in chunks])
        chunk = np.searchsorted(np.cumsum(lengths), self.starts, side="right")
        left = np.searchsorted(chunk, chunk, side="right") - np.arange(len(chunk))  # words from here to the chunk's end
        whole = np.array([c.endswith(b"\n") for c in chunks])
        self.owned = (left > overlap) | whole[chunk]
        self.joined = (data[self.ends] == 32) & (left > 1)  # the next word is in the same piece
        self.weights = weights[chunk]

        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int64)
        spelled = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~parted].tobytes())])
        coded = spelled.dictionary_encode()
        self.langs, lang = np.unique(np.array(langs, object), return_inverse=True)
        self.lang = lang[chunk]
        known, self.numbers = np.unique(self.lang * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)
        spelling, seeds = coded.dictionary.to_pylist(), [xxhash.xxh32_intdigest(name) for name in self.langs]
        hashes = [xxhash.xxh3_64_intdigest(spelling[at % len(spelling)], seeds[at // len(spelling)]) for at in known.tolist()]
        own = np.array(hashes, np.uint64)[self.numbers]
        self.pairs = mixed(mixed(own) + np.append(own[1:], np.uint64(0)))  # hash of each word and the next


def words_in(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[Words]:
    """The chunks of a task in blocks of about a million words."""
    langs, chunks, weights, size = [], [], [], 0
    for batch in batches:
        langs += batch.column(0).to_pylist()
        chunks += batch.column(1).cast(pa.binary()).to_pylist()
        weights += batch.column(2).to_pylist()
        size += batch.column(1).nbytes
        if size > 6 * BLOCK_WORDS:
            yield Words(langs, chunks, np.array(weights), overlap)
            langs, chunks, weights, size = [], [], [], 0
    if chunks:
        yield Words(langs, chunks, np.array(weights), overlap)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each is first, the number of each row's key, and the exact sums of weights."""
    distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, first, inverse, np.bincount(inverse, weights, len(distinct)).astype(np.int64)


def frequent_pairs(dictionary: DataFrame, overlap: int, min_count: int) -> tuple[np.ndarray, int]:
    """A filter that no pair of words with ``min_count`` occurrences fails, as packed bits, and its number of bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in words_in(batches, overlap):
            there = words.owned & words.joined
            pairs, _, _, totals = summed(words.pairs[there], words.weights[there])
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(totals)], ["pair", "n"])

    counted = dictionary.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    frequent = stored(counted.select("pair"), "pairs")
    bits = max(PAGE_BITS, min(FILTER_BITS, 1 << (16 * frequent.count()).bit_length()))
    place = F.col("pair").bitwiseAND(bits - 1)
    pages = frequent.select((place / PAGE_BITS).cast("int").alias("page"), (place % PAGE_BITS).alias("bit")).groupBy("page").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    packed = np.zeros((bits // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page in pages.toLocalIterator():
        packed[page["page"]] = np.frombuffer(page["bits"], np.uint8)
    return packed.ravel(), bits


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, words, a): how often each phrase of up to ``max_words`` words occurs, if at least ``min_count``
    times; the row of no words counts all words of the language."""
    overlap = max_words - 1
    dictionary = stored(parse(docs, text_col, lang_col, overlap), "chunks")
    frequent, bits = frequent_pairs(dictionary, overlap, min_count)
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in words_in(batches, overlap):
            place = words.pairs & np.uint64(bits - 1)
            likely = words.joined & ((sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1)
            there, key = np.flatnonzero(words.owned), words.numbers[words.owned]
            totals = np.bincount(words.lang[there], words.weights[there], len(words.langs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.langs, pa.string()), pa.array([""] * len(totals)), pa.array(np.zeros(len(totals), np.int32)),
                                              pa.array(totals)], ["lang", "phrase", "words", "a"])
            for size in range(1, max_words + 1):
                if size > 1:
                    on = likely[there + size - 2]
                    there = there[on]
                    key = inverse[on] * (words.numbers.max() + 1) + words.numbers[there + size - 1]
                if not len(there):
                    break
                _, first, inverse, totals = summed(key, words.weights[there])
                found = there[first]
                spelled = [words.text[a:b] for a, b in zip(words.starts[found].tolist(), words.ends[found + size - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.langs[words.lang[found]], pa.string()), pa.array(spelled, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(found), size, np.int32)), pa.array(totals)], ["lang", "phrase", "words", "a"])

    counted = dictionary.mapInArrow(count, "lang string, phrase string, words int, a long").groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))
    return stored(counted.filter((F.col("a") >= min_count) | (F.col("words") == 0)), "phrases")


def phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
            covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose parts go together most.

    Letters A-Z count as a-z; phrases never cross punctuation or line ends. A phrase that occurs a
    times is cut in two where the parts, found l and r times, go together least; its score is a
    millionth part of a*a/(l*r), rounded down. Phrases inside a longer one that occurs at least
    ``covered_percent`` as often are left out. Null texts count as empty, texts without a language as
    ``und``; repeated rows count as often as they occur; an empty table gives no rows.
    """
    counts = phrase_counts(docs, text_col, lang_col, max_words, min_count)
    candidates = counts.filter("words > 1")
    part = lambda side: counts.filter("words > 0").select("lang", F.col("phrase").alias(f"_{side}"), F.col("a").alias(side))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("_l"), F.expr("substring_index(phrase, ' ', k - words)").alias("_r"))
    wide = lambda x, y: f"CAST({x} AS DECIMAL(15, 0)) * CAST({y} AS DECIMAL(15, 0))"  # exact beyond 64 bits
    scored = cuts.join(part("l"), ["lang", "_l"]).join(part("r"), ["lang", "_r"]).withColumn(
        "score", F.expr(f"1000000 * {wide('a', 'a')} div ({wide('l', 'r')})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size), start ->
                      array_join(slice(split(phrase, ' '), start + 1, size), ' '))))""")
    longer = candidates.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    # Ranked within parts of a language first, so that no task sorts all phrases of one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*order))).filter(F.col("rank") <= top)
    best = ranked(ranked(kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64))), "_part"))
    words = counts.filter("words = 0").select("lang", F.col("a").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
