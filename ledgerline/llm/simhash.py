"""SimHash near-duplicates by the generalised pigeonhole principle.

Every text gets a 64-bit fingerprint of its word shingles. The 64 bits are grouped into
partitions of correlated bits, and each partition gets its own threshold. If the thresholds plus
one sum to the search radius plus one, two fingerprints within the radius differ by no more than
the threshold in at least one partition, so probing each partition up to its threshold finds
every pair. The thresholds come from a dynamic program over the estimated number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shared import cut, small_side, text_of

BITS = 64
BUCKET_ROWS = 1024
# Relative cost of shuffling one probe and of comparing one candidate pair.
PROBE_COST, PAIR_COST = 1.0, 0.01


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """Bit i is 1 if it is set in over half of the shingles' XXH64 hashes, repeats included.

    A-Z is lower-cased, words are split at ASCII white space; a text with fewer words is one
    shingle, a text with none has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1:])] or [digest(joined, seed)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], "<u8")
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
        ones += (np.ones(len(part), np.float32) @ bits).astype(np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of every row and the text's fingerprint as a signed long ``_print``."""
    read = docs.select(*keep, text_of(text_col).alias("_text"))
    schema = read.drop("_text").selectExpr("*", "0L AS _print").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(len(keep))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], [*keep, "_print"])

    return read.mapInArrow(score, schema)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j set: 64 x 64 sums over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            own = np.asarray(batch.column(0)).astype("<i8").view(np.uint8)
            bits = np.unpackbits(own, bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        if rows:
            cells = np.append(total.ravel(), rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = prints.select("_print").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in sums:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_partitions(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of near equal size, each grown by the bit most correlated with it."""
    p = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(rows: int, ones: np.ndarray, groups: list[list[int]], radius: int) -> tuple[float, list[int]]:
    """Estimated cost and one threshold per group (-1: not probed) whose (threshold + 1) sum to radius + 1.

    The pairs within distance t in a group are estimated from the share of ones of its bits.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        distance = np.array([1.0])
        for q in (2 * ones[b] * (1 - ones[b]) for b in group):
            distance = np.convolve(distance, [1 - q, q])
        costs, probes = [0.0], 0
        for t in range(min(radius, len(group)) + 1):
            probes += len(list(combinations(group, t))) if t < 4 else rows * BITS ** 4
            costs.append(PROBE_COST * rows * probes + PAIR_COST * rows * rows * distance[:t + 1].sum())
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for units, more in enumerate(costs):
                if spent + units <= radius + 1 and cost + more < step.get(spent + units, (np.inf,))[0]:
                    step[spent + units] = (cost + more, [*chosen, units - 1])
        best = step
    return best.get(radius + 1, (np.inf, []))


def plan_probes(rows: int, together: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(mask, flip) of every probe: look for equal ``(fingerprint & mask) ^ flip``; flip 0 is the indexed value."""
    rows = max(rows, 1)
    ones = np.diag(together) / rows
    plans = []
    for parts in range(1, radius + 2):
        groups = correlated_partitions(rows, together, parts)
        plans.append((*allocate_thresholds(rows, ones, groups, radius), groups))
    _, thresholds, groups = min(plans, key=lambda x: x[0])
    signed = lambda bits: int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])
    return [(signed(group), signed(flip)) for group, threshold in zip(groups, thresholds)
            for t in range(threshold + 1) for flip in combinations(group, t)]


def linked(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``radius`` connect: each member to the first of its component."""
    if len(values) == 2:
        return [(0, 1)] if int(values[0] ^ values[1]).bit_count() <= radius else []
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    left, links = near.sum(1) > 1, []
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        left[start], front = False, np.array([start])
        while len(front):
            reached = near[front].any(0) & left
            front = np.flatnonzero(reached)
            left[front] = False
            links += [(int(start), int(i)) for i in front]
    return links


def near_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``_print``, stored) with the components of all pairs within ``radius``.

    Fingerprints that meet in a probe's bucket are compared exactly. A bucket over ``bucket_rows``
    is split into slices, and each pair of slices is its own bounded group, so a large bucket is
    spread over tasks and still compared in full. No task returns more links than rows it reads.
    """
    rows, together = bit_statistics(prints)
    probes = plan_probes(rows, together, radius)
    choices = F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(flip).alias("flip")) for mask, flip in probes))
    probed = prints.select("_print", F.explode(choices).alias("p")).select(
        "_print", (F.col("p.flip") == 0).alias("own"),
        F.xxhash64("p.mask", F.col("_print").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip"))).alias("bucket"))
    sizes = (probed.groupBy("bucket").agg(F.count("*").alias("n"), F.max("own").alias("any_own"))
             .filter("n > 1 AND any_own").select("bucket", F.ceil(F.col("n") / bucket_rows).alias("slices")))
    met = probed.join(sizes, "bucket").withColumn("slice", F.pmod(F.xxhash64("_print"), "slices"))
    groups = (met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
              .select("_print", F.xxhash64("bucket", F.least("slice", "other"), F.greatest("slice", "other")).alias("group"))
              .groupBy("group").agg(F.collect_set("_print").alias("prints")).filter(F.size("prints") > 1).select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            flat, ends = np.asarray(column.flatten()), np.diff(np.asarray(column.offsets))
            a, b, at = [], [], 0
            for n in ends:
                own = flat[at:at + n]
                at += n
                for i, j in linked(own.view(np.uint64), radius):
                    a.append(own[i])
                    b.append(own[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: the id, the ``carry`` columns, fingerprint (16 hex digits) and component_id.

    Texts link if their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest id reachable over links, the row's own included. Null and blank texts have
    fingerprint 0 and link like any other. Rows without an id take part, but never name a component
    unless it has no id at all (null). Repeated rows give repeated results, an empty table none.
    """
    own = ["_id", *(f"_carry_{i}" for i in range(len(carry)))]
    read = docs.select(F.col(id_col).alias("_id"), *(F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)),
                       F.col(text_col).alias("_source"))
    rows = cut(with_fingerprints(read, "_source", shingle_words, own))
    prints = cut(rows.groupBy("_print").agg(F.min("_id").alias("first_id")))
    found = connected_components(near_links(prints, max_bits))
    member = prints.join(found, prints["_print"] == found["node"], "left").select(
        "_print", "first_id", F.coalesce("component", "_print").alias("component"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = small_side(cut(member.join(names, "component").select("_print", "component_id")))  # stored: a frequent fingerprint can be split
    return rows.join(named, "_print", "left").select(
        F.col("_id").alias(id_col), *(F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)),
        F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")
