"""Compression of vectors to a few codebook indexes: product quantisation in whole numbers.

Vectors are cut into parts, and each part is replaced by the nearest entry of that part's codebook.
Entries move to the middle of their parts in a few rounds. Most parts keep their entry from one round
to the next, so each carries two bounds: on its distance to its own entry and to all others, each
stamped with the round it was measured in. As the codebooks of all rounds are kept, a bound is
loosened by how far an entry has come since then in a straight line, which is less than the sum of its
steps; only where the bounds then meet are distances measured again. The result is that of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import cut, small_side, stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 1 << 27  # of a component, so that squared distances fit in 64 bits
SLACK = 1e-6  # for rounding in distances; far below the difference that two unequal distances can have in practice
SEARCH_ROWS = 4096


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered points to entries: (points, entries)."""
    reach = max(int(np.abs(x).max(initial=0)) for x in (points, entries))
    if points.shape[1] * (2 * reach) ** 2 < 1 << 53:  # every term is then exact in double precision
        a, b = points.astype(float), entries.astype(float)
        return ((a ** 2).sum(1)[:, None] - 2 * (a @ b.T) + (b ** 2).sum(1)).astype(np.int64)
    total = np.zeros((len(points), len(entries)), np.int64)
    for i in range(points.shape[1]):
        total += (points[:, i, None] - entries[:, i]) ** 2
    return total


class Bounds:
    """For one part of many vectors: the nearest entry, bounds on its distance and on that of all others, and their rounds."""

    def __init__(self, nearest: np.ndarray, upper: np.ndarray, lower: np.ndarray, upper_round: np.ndarray, lower_round: np.ndarray):
        self.nearest, self.upper, self.lower, self.upper_round, self.lower_round = nearest, upper, lower, upper_round, lower_round

    @staticmethod
    def unknown(rows: int) -> "Bounds":
        """Bounds that force a search."""
        return Bounds(np.zeros(rows, np.int32), np.full(rows, np.inf, np.float32), np.zeros(rows, np.float32), np.zeros(rows, np.int32), np.zeros(rows, np.int32))

    def update(self, points: np.ndarray, history: np.ndarray) -> int:
        """Find the nearest entry in the last codebook of ``history``; returns how many rows had to be searched."""
        now = len(history) - 1
        moved = np.sqrt(((history[now] - history) ** 2).sum(2, dtype=float)) * (1 + SLACK)  # (rounds, entries)
        farthest = moved.argmax(1)
        others = moved.copy()
        others[np.arange(now + 1), farthest] = 0
        most, second = moved.max(1), others.max(1)
        nearest_other = self.lower - np.where(self.nearest == farthest[self.lower_round], second[self.lower_round], most[self.lower_round])
        open_rows = np.flatnonzero(~(self.upper + moved[self.upper_round, self.nearest] < nearest_other))
        if len(open_rows):
            own = history[now][self.nearest[open_rows]]
            self._measured(open_rows, ((points[open_rows] - own) ** 2).sum(1), None, now)
            open_rows = open_rows[~(self.upper[open_rows] < nearest_other[open_rows])]
        for at in range(0, len(open_rows), SEARCH_ROWS):
            rows = open_rows[at:at + SEARCH_ROWS]
            distances = squared(points[rows], history[now])
            self.nearest[rows] = distances.argmin(1)  # the first of equals
            closest = distances[np.arange(len(rows)), self.nearest[rows]]
            distances[np.arange(len(rows)), self.nearest[rows]] = np.iinfo(np.int64).max
            self._measured(rows, closest, distances.min(1), now)
        return len(open_rows)

    def _measured(self, rows: np.ndarray, own: np.ndarray, other: np.ndarray | None, now: int) -> None:
        self.upper[rows], self.upper_round[rows] = np.sqrt(own) * (1 + SLACK), now
        if other is not None:
            self.lower[rows], self.lower_round[rows] = np.sqrt(other) * (1 - SLACK), now


def column(batch: pa.RecordBatch, name: str, rows: int) -> np.ndarray:
    """A list column of equal lengths as (rows, length)."""
    return batch.column(batch.schema.names.index(name)).flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def assigned(table: DataFrame, history: np.ndarray, first: bool) -> DataFrame:
    """Every vector with its nearest entries and bounds, and rows with each task's sum of the parts of every entry."""
    parts, entries, width = history.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, width, entries)), np.zeros((parts, entries), np.int64)
        row_type, listed = None, lambda x, kind: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(kind))
        for batch in batches:
            rows, row_type = len(batch), batch.schema.field("row").type
            if not rows:
                continue
            points = column(batch, "vector", rows).astype(np.int64)
            if first:
                bounds = [Bounds.unknown(rows) for _ in range(parts)]
            else:
                columns = [column(batch, n, rows).copy() for n in ("nearest", "bounds", "rounds")]
                bounds = [Bounds(columns[0][:, p].copy(), columns[1][:, 2 * p].copy(), columns[1][:, 2 * p + 1].copy(),
                                 columns[2][:, 2 * p].copy(), columns[2][:, 2 * p + 1].copy()) for p in range(parts)]
            error = np.zeros(rows, np.int64)
            for p, bound in enumerate(bounds):
                own = points[:, p * width:(p + 1) * width]
                bound.update(own, history[:, p])
                error += ((own - history[-1, p][bound.nearest]) ** 2).sum(1)
                counts[p] += np.bincount(bound.nearest, minlength=entries)
                for i in range(width):
                    sums[p, i] += np.bincount(bound.nearest, own[:, i], entries)
            nearest = np.stack([b.nearest for b in bounds], 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), listed(points.astype(np.int32), pa.int32()), listed(nearest, pa.int32()),
                listed(np.stack([x for b in bounds for x in (b.upper, b.lower)], 1), pa.float32()),
                listed(np.stack([x for b in bounds for x in (b.upper_round, b.lower_round)], 1), pa.int32()),
                pa.array(error), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.list_(pa.int64()))],
                names)
        part, entry = np.nonzero(counts)
        if len(part):
            none = lambda kind: pa.nulls(len(part), kind)
            yield pa.RecordBatch.from_arrays([
                none(row_type), none(pa.list_(pa.int32())), none(pa.list_(pa.int32())), none(pa.list_(pa.float32())), none(pa.list_(pa.int32())),
                none(pa.int64()), pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
                listed(sums[part, :, entry].astype(np.int64), pa.int64())], names)

    names = ["row", "vector", "nearest", "bounds", "rounds", "error", "part", "entry", "n", "total"]
    row = table.schema["row"].dataType.simpleString()
    schema = table.select("row").selectExpr(
        "row", "CAST(NULL AS ARRAY<INT>) AS vector", "CAST(NULL AS ARRAY<INT>) AS nearest", "CAST(NULL AS ARRAY<FLOAT>) AS bounds",
        "CAST(NULL AS ARRAY<INT>) AS rounds", "CAST(NULL AS LONG) AS error", "CAST(NULL AS INT) AS part", "CAST(NULL AS INT) AS entry",
        "CAST(NULL AS LONG) AS n", "CAST(NULL AS ARRAY<LONG>) AS total").schema
    schema["row"].nullable = True
    return table.mapInArrow(assign, schema)


def moved_entries(table: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook with each entry in the middle of its parts, rounded down; entries without parts stay."""
    found = table.filter("part IS NOT NULL").select("part", "entry", "n", F.posexplode("total").alias("at", "x")).groupBy("part", "entry", "at").agg(
        F.sum("x").alias("x"), F.sum("n").alias("n"))
    codebook = codebook.copy()
    for r in found.collect():  # as many rows as the codebook has numbers
        codebook[r["part"], r["entry"], r["at"]] = r["x"] // r["n"]
    return codebook


def encoded(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = (), parts: int = PARTS,
            entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """One row per usable vector: the id, the ``carry`` columns, code (two hex digits for each part), error and codebooks_sha256.

    Components are multiplied by ``scale`` and rounded down. Vectors that are null or empty, or hold null
    or non-finite components, are dropped, as are those of another length than most (of two lengths
    equally frequent, the shorter counts). Lengths that can't be divided into ``parts`` are filled up with
    zeros. The codebooks start as the parts of the ``entries`` smallest ids, of all vectors if there are
    fewer. error is the squared distance from the vector to its code. Repeated rows repeat; an empty table
    gives no rows.
    """
    usable = vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = usable.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else parts
    filled = F.concat(F.col(vector_col), F.array_repeat(F.lit(0).cast("float"), -length % parts))
    whole = F.transform(filled, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    table = usable.filter(F.size(vector_col) == length).select(F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry))).alias("row"),
                                                               whole.alias("vector"))
    start = np.array([r["vector"] for r in table.orderBy(F.col("row.id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64)
    history = start.reshape(len(start), parts, -(-length // parts)).transpose(1, 0, 2)[None]
    if len(start):
        for done in range(rounds):
            table = stored(assigned(table, history, done == 0), "codes")
            history = np.concatenate([history, moved_entries(table, history[-1])[None]])
            table = table.filter("part IS NULL")
        table = assigned(table, history, rounds == 0).filter("part IS NULL")
    else:
        table = table.selectExpr("row", "vector AS nearest", "0L AS error")
    digest = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("nearest", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return table.select(F.col("row.id").alias(id_col), *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)), code.alias("code"), "error",
                        F.lit(digest).alias("codebooks_sha256"))


def with_group_error(codes: DataFrame, group_col: str, name: str = "label_error") -> DataFrame:
    """The codes with the error summed over all rows of equal ``group_col``; rows without one are a group."""
    kept = stored(codes, "errors")
    sums = small_side(cut(kept.groupBy(F.col(group_col).alias("_group")).agg(F.sum("error").alias(name))))
    return kept.join(sums, F.col(group_col).eqNullSafe(F.col("_group"))).drop("_group")
