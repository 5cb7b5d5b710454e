"""A language model in Elias-Fano tries of word and character n-grams.

Tokens are lower-case words and one end per text; words never seen in training are one unknown
token. A token's probability depends on the two before it: the counts of the word triple and of
the word pair are each mixed with the probability under the shorter context, by a strength that
suits left-out occurrences of training texts best.

Without context, word counts are discounted, and what is taken off is shared out by spelling: the
probability of a word's characters and of its end, each given up to four characters before it.
Rare words get their own part of it, the unknown token all that no known word gets. Character
n-grams are counted once for each distinct word, discounted, interpolated over context lengths and
quantised.

The tries' levels are compact arrays in a shared folder that every task maps into memory: a node's
children lie between two monotone pointers, and a symbol is found among them by successor search.
"""

from __future__ import annotations

from ast import literal_eval
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.elias_fano import Pointers, map_arrays, write_arrays
from ledgerline.llm.shared import cut, text_of
from ledgerline.session import checkpoint_dir, new_run_id

ORDER, DISCOUNT, BASE_SMOOTHING = 5, 0.75, 0.1
# White space never occurs in a word, so two such characters can mark its ends.
WORD_START, WORD_END = 9, 32
TRIE_FILES, WORDS_PER_FILE = 8, 250_000
CACHED_WORDS, SCORED_AT_ONCE = 300_000, 50_000
STEP = 40 / 65535  # of the quantised natural logarithms
TEXT_START = b"\t"  # stands twice before each text; no word is white space
# Tokens handled at once have so few distinct words that three of their numbers fit a long.
NUMBER_BITS, TOKENS_AT_ONCE, TOKENS_PER_FILE = 21, 2_000_000, 2_500_000
STRENGTHS = [4.0 ** k for k in range(9)]  # of the shorter context; all are tried
TRIPLES_AT_ONCE = 500_000


def words_in(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts' words, split at ASCII white space with A-Z in lower case, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    words, text = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at a text's ends leaves empty ones
    return words.filter(real).dictionary_encode(), np.bincount(text.filter(real).to_numpy(), minlength=len(texts))


def framed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words between their marks in one array, where each begins, and the places left in its word from each on."""
    flat = np.frombuffer(b"".join([b"\t%b " % w for w in words]), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    return flat, ends - lengths, np.repeat(ends, lengths) - np.arange(len(flat))


def quantised(values: np.ndarray) -> np.ndarray:
    return np.round(np.clip(-np.log(values) / STEP, 0, 65535)).astype("<u2")


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over the texts of a one-column table; counted within each task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = words_in(batch.column(0))
            times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.large_binary()).cast(pa.binary()), pa.array(times)], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([b""], pa.binary()), pa.array([len(batch)])], ["word", "n"])  # one end per text

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> DataFrame:
    """(shard, gram, n): characters packed into a long with their number on top; a gram's first one decides its shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, _, left = framed(batch.column(0).to_pylist())
            packed, grams = np.zeros(len(flat), np.int64), []
            for size in range(1, ORDER + 1):
                packed = packed[:len(flat) - size + 1] << 8 | flat[size - 1:]
                inside = left[:len(packed)] >= size
                grams.append(packed[inside] | size << 56)
                packed = np.append(packed, 0)
            grams, times = np.unique(np.concatenate(grams), return_counts=True)
            size = grams >> 56
            first = grams >> 8 * (size - 1) & 255
            yield pa.RecordBatch.from_arrays([pa.array(first % TRIE_FILES), pa.array(grams), pa.array(times)], ["shard", "gram", "n"])

    return words.mapInArrow(count, "shard long, gram long, n long").groupBy("shard", "gram").agg(F.sum("n").alias("n"))


def trie_levels(grams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of a shard's trie. Level 1 is the character itself; below it, nodes are numbered in order."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    above, arrays = np.arange(256), {}
    for size in range(2, ORDER + 1):
        own = slice(*np.searchsorted(grams, [size << 56, size + 1 << 56]))
        keys, n = grams[own] & (1 << 56) - 1, counts[own]
        parent = np.searchsorted(above, keys >> 8)
        pointers = Pointers.encode(np.searchsorted(parent, np.arange(len(above) + 1)))
        total, kinds = np.bincount(parent, n, len(above)), np.bincount(parent, minlength=len(above))
        arrays |= {f"symbols{size}": keys.astype(np.uint8), f"shares{size}": quantised((n - DISCOUNT) / total[parent]),
                   f"rest{size}": quantised(np.where(kinds > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)),
                   f"low_bits{size}": np.array([pointers.low_bits]), f"low{size}": pointers.low,
                   f"high{size}": pointers.high, f"ranks{size}": pointers.ranks}
        above = keys
    return arrays


def stored_shards(rows: DataFrame, files: int, folder: str, build) -> list[tuple[int, str, list]]:
    """Group rows by ``shard`` and store ``build(other columns)`` of each; (shard, path, layout) comes back."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.table(b.columns, b.schema.names) for b in batches if len(b)]
        if not tables:
            return
        shard, *others = (np.concatenate([t.column(i).to_numpy() for t in tables]) for i in range(tables[0].num_columns))
        for s in np.unique(shard).tolist():
            path, layout = write_arrays(folder, build(*(c[shard == s] for c in others)))
            yield pa.RecordBatch.from_pylist([{"shard": s, "path": path, "layout": repr(layout)}])

    done = rows.repartition(files, "shard").mapInArrow(store, "shard long, path string, layout string").collect()
    return [(r["shard"], r["path"], literal_eval(r["layout"])) for r in done]


def successors(symbols: np.ndarray, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted symbol is among the sorted ``symbols`` from low to end, and whether it is there."""
    left, right = low.copy(), end.copy()
    open_ = np.flatnonzero(left < right)
    while len(open_):
        a, b = left[open_], right[open_]
        middle = a + b >> 1
        less = symbols[middle] < wanted[open_]
        left[open_], right[open_] = a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
        open_ = open_[a < b]
    return left, (left < end) & (symbols[np.minimum(left, len(symbols) - 1)] == wanted)


def pair_shard(first: np.ndarray, second: np.ndarray, files: int) -> np.ndarray:
    """The file of a word pair and all that follows it, so that no single frequent word fills one."""
    hashed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ second.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((hashed >> np.uint64(32)) % np.uint64(files)).astype(np.min_scalar_type(files))


def slices_of(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, and where."""
    order = np.argsort(shards, kind="stable")
    begins = np.flatnonzero(np.diff(shards[order], prepend=-1)) if len(order) else order
    for own in np.split(order, begins[1:]) if len(order) else []:
        yield int(shards[own[0]]), own


def triple_counts(texts: DataFrame, parts: dict, files: int) -> DataFrame:
    """(shard, size, triples): word triples with their numbers, counted within each task and compressed.

    Pairs are not sent: each is followed by something, a text's end by the next start.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(parts)
        for batch in batches:
            flat, _ = own.numbered(batch.column(0))
            flat, end = np.append(flat, np.int32(0)), own[b""]
            for at in range(0, len(flat) - 2, TOKENS_AT_ONCE):
                piece = flat[at:at + TOKENS_AT_ONCE + 2]
                used, x = own.ranked(piece)
                keys = x[:-2] << 2 * NUMBER_BITS | x[1:-1] << NUMBER_BITS | x[2:]
                keys, times = np.unique(keys[piece[:-2] != end], return_counts=True)
                ids = own.ids[used].astype(np.uint32)
                triple = [ids[keys >> shift & (1 << NUMBER_BITS) - 1] for shift in (2 * NUMBER_BITS, NUMBER_BITS, 0)]
                columns = np.stack([*triple, times.astype(np.uint32)])
                for shard, rows in slices_of(pair_shard(*triple[:2], files)):
                    # Bytes of the same place stand together, as the high ones are mostly equal.
                    planes = np.ascontiguousarray(columns[:, rows]).view(np.uint8).reshape(4, -1, 4).transpose(0, 2, 1)
                    yield pa.RecordBatch.from_pylist([{"shard": shard, "size": len(rows), "triples": pa.compress(planes.tobytes(), "zstd", asbytes=True)}])
            own.forget_many()

    return texts.mapInArrow(count, "shard long, size long, triples binary")


def context_levels(sizes: np.ndarray, triples: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of a shard's trie of word triples; every node below the first level has its count."""
    planes = [np.frombuffer(pa.decompress(t, 16 * int(n), "zstd"), np.uint8).reshape(4, 4, -1) for n, t in zip(sizes, triples)]
    first, second, third, times = (np.concatenate([np.ascontiguousarray(p[k].T).view(np.uint32).ravel() for p in planes]) for k in range(4))
    pairs, pair = np.unique(first.astype(np.uint64) << np.uint64(32) | second, return_inverse=True)
    keys = pair.astype(np.uint64) << np.uint64(32) | third
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.add.reduceat(times[order].astype(np.int64), begins)
    parent = (keys[begins] >> np.uint64(32)).astype(np.int64)
    firsts, at = np.unique(pairs >> np.uint64(32), return_index=True)
    arrays = {"symbols1": firsts.astype(np.uint32)}
    for size, symbols, n, starts in ((2, pairs, np.bincount(parent, counts).astype(np.int64), np.append(at, len(pairs))),
                                     (3, keys[begins], counts, np.searchsorted(parent, np.arange(len(pairs) + 1)))):
        pointers = Pointers.encode(starts)
        arrays |= {f"symbols{size}": symbols.astype(np.uint32), f"counts{size}": n.astype(np.min_scalar_type(n.max())),
                   f"low_bits{size}": np.array([pointers.low_bits]), f"low{size}": pointers.low, f"high{size}": pointers.high,
                   f"ranks{size}": pointers.ranks}
    return arrays


def word_table(keys: np.ndarray, counts: np.ndarray, spelled: np.ndarray) -> dict[str, np.ndarray]:
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return {"words": keys[order], "counts": counts[order], "spelled": quantised(spelled[order])}


class Model(dict):
    """The stored model as a task uses it. As a dict it numbers the words met so far."""

    def __init__(self, parts: dict):
        self.total, self.distinct, self.word_files = parts["total"], parts["distinct"], parts["word_files"]
        self.words = {s: map_arrays(path, layout) for s, path, layout in parts["words"]}
        self.tries = {}
        for s, path, layout in parts["tries"]:
            a = map_arrays(path, layout)
            self.tries[s] = [(Pointers(int(a[f"low_bits{k}"][0]), a[f"low{k}"], a[f"high{k}"], a[f"ranks{k}"]),
                              a[f"symbols{k}"], a[f"shares{k}"], a[f"rest{k}"]) for k in range(2, ORDER + 1)]
        self.single, self.unseen = parts["single"], parts["unseen"]
        # Words are known by their place in all tables together.
        self.first_ids = dict(zip(self.words, np.cumsum([0, *(len(t["words"]) for t in self.words.values())]).tolist()))
        self.contexts, self.context_files = {}, parts["context_files"]
        for s, path, layout in parts["contexts"]:
            a = map_arrays(path, layout)
            self.contexts[s] = a["symbols1"], *((Pointers(int(a[f"low_bits{k}"][0]), a[f"low{k}"], a[f"high{k}"], a[f"ranks{k}"]),
                                                 a[f"symbols{k}"], a[f"counts{k}"]) for k in (2, 3))
        self.strengths, self.texts = parts["strengths"], parts["texts"]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new, self.counts, self.scores, self.ids = [], np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self[TEXT_START]  # is number 0

    def forget_many(self) -> None:
        if len(self) > CACHED_WORDS:
            self.forget()

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def looked_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, spelling probability and id of each word; 0, the unknown token's and an unused id if it is not in the table."""
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in words], np.uint64)
        order = np.argsort(hashes)  # neighbours in a file are then read together
        shards = hashes[order] % np.uint64(self.word_files)
        counts, spelled, ids = np.zeros(len(words), np.int64), np.full(len(words), self.unseen), np.full(len(words), self.distinct)
        for shard, table in self.words.items():
            own = order[shards == shard]
            at = np.minimum(np.searchsorted(table["words"], hashes[own]), len(table["words"]) - 1)
            known = table["words"][at] == hashes[own]
            counts[own[known]] = table["counts"][at[known]]
            spelled[own[known]] = np.exp(-STEP * table["spelled"][at[known]])
            ids[own[known]] = self.first_ids[shard] + at[known]
        return counts, spelled, ids

    def spelling(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's characters: every context met in training mixes its share with the shorter one's."""
        flat, begins, left = framed(words)
        chance = self.single[flat]
        paths = {}
        for shard in self.tries:
            start = np.flatnonzero(flat % TRIE_FILES == shard)
            paths[shard] = start, flat[start].astype(np.int64)
        for size in range(2, ORDER + 1):  # longer contexts build on shorter ones, whatever file those are in
            for shard, levels in self.tries.items():
                start, node = paths[shard]
                inside = left[start] >= size
                paths[shard] = self.extend(chance, flat, size, start[inside], node[inside], *levels[size - 2])
        logs = np.log10(chance)
        logs[begins] = 0
        return np.add.reduceat(logs, begins)

    @staticmethod
    def extend(chance, flat, size, start, node, pointers, symbols, shares, rest) -> tuple[np.ndarray, np.ndarray]:
        """Mix the shares of n-grams of ``size`` into the chance of their last character; the n-grams found, and their nodes."""
        if not len(start) or not len(symbols):
            return start[:0], node[:0]
        target = start + size - 1
        at, found = successors(symbols, pointers[node], pointers[node + 1], flat[target])
        low, at = at, np.minimum(at, len(symbols) - 1)
        chance[target] = np.where(found, np.exp(-STEP * shares[at]), 0) + np.exp(-STEP * rest[node]) * chance[target]
        return start[found], low[found]

    def without_context(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        freed = DISCOUNT * self.distinct / self.total if self.total else 1
        return np.maximum(counts - DISCOUNT, 0) / max(self.total, 1) + freed * spelled

    def learn_new(self) -> None:
        for at in range(0, len(self.new), SCORED_AT_ONCE):
            part = self.new[at:at + SCORED_AT_ONCE]
            counts, spelled, ids = self.looked_up(part)
            self.counts, self.scores = np.append(self.counts, counts), np.append(self.scores, np.log10(self.without_context(counts, spelled)))
            self.ids = np.append(self.ids, ids)
        self.new = []
        self.ids[0] = self.distinct + 1

    def numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' tokens, each text after two starts, and where each text begins."""
        words, sizes = words_in(texts)
        known = np.fromiter(map(self.__getitem__, words.dictionary.cast(pa.large_binary()).to_pylist()), np.int32, len(words.dictionary))
        end = self[b""]
        self.learn_new()
        stops = np.cumsum(sizes + 3)
        flat = np.zeros(stops[-1] if len(stops) else 0, np.int32)
        flat[np.arange(len(words)) + np.repeat(np.arange(len(sizes)) * 3 + 2, sizes)] = known[words.indices.to_numpy()]
        flat[stops - 1] = end
        return flat, stops - sizes - 3

    def ranked(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct numbers in the order of their ids, and the place of each number among them."""
        used = np.flatnonzero(np.bincount(numbers))
        used = used[np.argsort(self.ids[used])]
        rank = np.zeros(len(self), np.int64)
        rank[used] = np.arange(len(used))
        return used, rank[numbers]

    def pair_counts(self, first: np.ndarray, second: np.ndarray, followers: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The file of each pair of word ids, how often it occurred, and where those that followed it begin and end."""
        shards = pair_shard(first, second, self.context_files)
        times, low, end = np.zeros((3, len(first)), np.int64)
        for shard, own in slices_of(shards):
            if shard in self.contexts:
                firsts, (pointers, symbols, counts), (below, _, _) = self.contexts[shard]
                wanted = first[own].astype(np.uint32)
                root = np.minimum(np.searchsorted(firsts, wanted), len(firsts) - 1)
                there = firsts[root] == wanted
                own, root = own[there], root[there]
                at, found = successors(symbols, pointers[root], pointers[root + 1], second[own].astype(np.uint32))
                own, at = own[found], at[found]
                times[own] = counts[at]
                if followers:
                    low[own], end[own] = below[at], below[at + 1]
        return shards, times, low, end

    def stored_triples(self, shard: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
        """How often each distinct triple of a file occurred, its last word's probability without context, and the
        counts of ``context_counts``. A start is no last word."""
        _, (_, seconds, before), (pointers, thirds, times) = self.contexts[shard]
        begins, start = pointers[np.arange(len(seconds) + 1)], self.distinct + 1
        for at in range(0, len(thirds), TRIPLES_AT_ONCE):
            own = at + np.flatnonzero(thirds[at:at + TRIPLES_AT_ONCE] != start)
            pair = np.searchsorted(begins, own, "right") - 1
            second, third, n = seconds[pair], thirds[own], times[own].astype(np.int64)
            single = np.where(second == start, self.texts, self.stored_words(second)[0])
            pairs, place = np.unique(second.astype(np.int64) << 32 | third, return_inverse=True)
            followed = self.pair_counts(pairs >> 32, pairs & (1 << 32) - 1, followers=False)[1][place]
            yield n, self.without_context(*self.stored_words(third)), [(followed, single), (n, before[pair].astype(np.int64))]

    def stored_words(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and spelling probability of words by their ids; zeros for a start."""
        counts, spelled = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for shard, table in self.words.items():
            at = ids.astype(np.int64) - self.first_ids[shard]
            own = np.flatnonzero((at >= 0) & (at < len(table["words"])))
            counts[own], spelled[own] = table["counts"][at[own]], np.exp(-STEP * table["spelled"][at[own]])
        return counts, spelled

    def context_counts(self, numbers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each number from the third on: how often it followed the one before it, and the two before it, and how often those occurred."""
        used, x = self.ranked(numbers)
        ids = self.ids[used]
        pairs, pair = np.unique(x[:-1] << NUMBER_BITS | x[1:], return_inverse=True)
        shards, times, low, end = self.pair_counts(ids[pairs >> NUMBER_BITS], ids[pairs & (1 << NUMBER_BITS) - 1])
        before, last = times[pair[:-1]], times[pair[1:]]
        triples = np.zeros(len(before), np.int64)
        possible = np.flatnonzero((before > 0) & (last > 0))
        for shard, own in slices_of(shards[pair[possible]]):
            own = possible[own]
            _, _, (_, symbols, counts) = self.contexts[shard]
            at, found = successors(symbols, low[pair[own]], end[pair[own]], ids[x[own + 2]].astype(np.uint32))
            triples[own[found]] = counts[at[found]]
        single = np.where(numbers[1:-1] == 0, self.texts, self.counts[numbers[1:-1]])
        return [(last, single), (triples, before)]

    def in_context(self, flat: np.ndarray) -> np.ndarray:
        """log10 probability of each number given the two before it; 0 for starts."""
        scores, chances = np.zeros(len(flat)), 10 ** self.scores
        for at in range(0, len(flat) - 2, TOKENS_AT_ONCE):
            piece = flat[at:at + TOKENS_AT_ONCE + 2]
            scores[at + 2:at + len(piece)] = np.log10(mixed(chances[piece[2:]], self.context_counts(piece), self.strengths))
        scores[flat == 0] = 0
        return scores


def mixed(chance: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]], strengths: tuple[float, ...]) -> np.ndarray:
    """Probabilities under the longest context, from those without any."""
    for (times, total), strength in zip(counts, strengths):
        chance = (times + strength * chance) / (total + strength)
    return chance


def fit_strengths(spark: SparkSession, parts: dict) -> tuple[float, ...]:
    """The strengths that make the tokens of all training texts, each left out of the counts, most probable.

    Equal triples have equal probabilities, so each distinct one is looked up once in the stored levels.
    """
    tried = list(product(STRENGTHS, repeat=2))
    if not parts["contexts"]:
        return tried[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(parts)
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                sums = np.zeros(len(tried))
                for times, chance, counts in own.stored_triples(shard) if shard in own.contexts else ():
                    (n, total), (_, before) = counts
                    again = times > 1  # the others, left out, leave a product, whose logarithm needs no sum for each strength
                    rest = [times @ np.log10(before - 1 + longer) - np.log10(longer) * (~again).sum() for longer in STRENGTHS]
                    for i, strength in enumerate(STRENGTHS):
                        shorter = mixed(chance, [(n - 1, total - 1)], (strength,))
                        alone, shorter = np.log10(shorter[~again]).sum(), shorter[again]
                        sums[i * len(STRENGTHS):][:len(STRENGTHS)] += [
                            alone + times[again] @ np.log10(times[again] - 1 + longer * shorter) - rest[k] for k, longer in enumerate(STRENGTHS)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(tried))), pa.array(sums)], ["tried", "score"])

    files = parts["context_files"]
    rows = spark.range(0, files, 1, files).mapInArrow(score, "tried long, score double").groupBy("tried").agg(F.sum("score").alias("score")).collect()
    return tried[max(rows, key=lambda r: (r["score"], r["tried"]))["tried"]]


def train(texts: DataFrame, text_col: str = "text") -> dict:
    """Count all texts and store the model's levels; what is returned names the files and holds a few sums."""
    folder = f"{checkpoint_dir(texts.sparkSession)}/ngram-model-{new_run_id()}"
    texts = texts.select(text_of(text_col).alias("text"))
    words = cut(word_counts(texts))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = cut(gram_counts(words))
    single = np.ones(256)
    for row in grams.filter(F.shiftright("gram", 56) == 1).collect():  # at most one row per byte value
        if row["gram"] & 255 != WORD_START:
            single[row["gram"] & 255] += row["n"]
    files = 1 + distinct // WORDS_PER_FILE
    # The remainder of the hash as an unsigned number.
    hashed = F.xxhash64("word")
    shard = F.pmod(F.pmod(hashed, F.lit(files)) + F.when(hashed < 0, F.lit(2 ** 64 % files)).otherwise(0), F.lit(files))
    parts = {"total": total, "distinct": distinct, "unseen": 1.0, "single": single / single.sum(), "word_files": files, "words": [],
             "texts": 0, "context_files": 1 + total // TOKENS_PER_FILE, "contexts": [], "strengths": (1.0, 1.0),
             "tries": stored_shards(grams.select("shard", F.col("gram").alias("key"), "n"), TRIE_FILES, folder, trie_levels)}

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(parts)
        for batch in batches:
            spelled = 10 ** model.spelling(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), pa.array(spelled)], ["shard", "key", "n", "spelled"])

    # Every known word asks the trie once; what no known word gets is the unknown token's.
    known = cut(words.select(shard.alias("shard"), hashed.alias("key"), "word", "n").mapInArrow(spell, "shard long, key long, n long, spelled double"))
    ends = words.filter(F.octet_length("word") == 0).first()
    parts |= {"unseen": max(1 - (known.agg(F.sum("spelled")).first()[0] or 0.0), 1e-6), "texts": ends["n"] if ends else 0,
              "words": stored_shards(known, files, folder, word_table)}
    parts["contexts"] = stored_shards(triple_counts(texts, parts, parts["context_files"]), parts["context_files"], folder, context_levels)
    return parts | {"strengths": fit_strengths(texts.sparkSession, parts)}


def scored_texts(docs: DataFrame, model: dict, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row with n_tokens, n_known, train_tokens, base_score and score.

    n_known counts tokens seen in training; base_score is the text's log10 probability from smoothed
    token counts alone, score that of the model. Null counts as empty text, which is one end token.
    """
    read = docs.select(*carry, text_of(text_col).alias("_text"))
    schema = read.drop("_text").selectExpr("*", "0L AS n_tokens", "0L AS n_known", "0L AS train_tokens", "0D AS base_score", "0D AS score").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(model)
        for batch in batches:
            flat, begins = own.numbered(batch.column(len(carry)))
            base = np.log10((own.counts + BASE_SMOOTHING) / (own.total + BASE_SMOOTHING * (own.distinct + 1)))
            base[0] = 0  # starts are no tokens
            summed = lambda values: np.add.reduceat(values, begins) if len(begins) else values
            columns = [pa.array(np.diff(begins, append=len(flat)) - 2, pa.int64()), pa.array(summed((own.counts > 0)[flat].astype(np.int64))),
                       pa.array(np.full(len(begins), own.total), pa.int64()), pa.array(summed(base[flat])), pa.array(summed(own.in_context(flat)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)
            own.forget_many()

    return read.mapInArrow(score, schema)
