"""Token-id output: documents tokenised and packed into fixed-length rows.

Rows are filled by best-fit decreasing: pieces go longest first into the row whose free space fits
them most tightly, found by a segment tree over capacities. Documents longer than a row are split,
and nothing is dropped: ``unpacked`` gives every document's ids back.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import text_of

ROW_TOKENS = 2048
# Tokens packed together, which bounds a task's memory; a partition may hold any number of such windows.
WINDOW_TOKENS = 16 << 20
CACHED_WORDS = 300_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder(dict):
    """Token ids of whole texts as little-endian uint16 bytes, by way of a cache of words.

    The split pattern always breaks before a space that follows other text, so a text without
    double spaces can be encoded word by word with the same result.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        parsed = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = len(parsed)  # the first free id marks the end of a document
        self.encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=parsed, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[chunk] = ids = self.direct(chunk)
        return ids

    def direct(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if "  " in text:
            return np.frombuffer(self.direct(text), "<u2")
        first, *rest = text.split(" ")
        return np.frombuffer(self[first] + b"".join([self[" " + word] for word in rest]), "<u2")


class Capacities:
    """Open rows by free space; a segment tree counts them, so the tightest fit takes logarithmic time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, capacity: int, by: int) -> None:
        at = capacity + self.leaves
        while at:
            self.counts[at] += by
            at >>= 1

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The fullest row with room for ``need``, and its free space."""
        at = need + self.leaves
        while not self.counts[at]:
            while at & 1:  # the right edge of a subtree: what is larger lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.counts[2 * at])
        capacity = at - self.leaves
        self._change(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """The pieces (by index) of every row; no row exceeds ``size``."""
    free, rows = Capacities(size), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[piece])
        row, capacity = found or (len(rows), size)
        if not found:
            rows.append([])
        rows[row].append(piece)
        if capacity > lengths[piece]:
            free.add(capacity - lengths[piece], row)
    return rows


def packed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_tokens: int = ROW_TOKENS,
                ranks_path: str | None = None, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row of the id matrix per output row.

    - row_id: unique, not gapless
    - token_ids: ``row_tokens`` little-endian uint16 ids; what no segment covers is the end id
    - n_tokens: ids covered by segments
    - doc_ids, doc_offsets: per segment, its document and where in the document's ids it starts
    - cu_seqlens: cumulative segment lengths, from 0 to n_tokens
    - position_resets: places in the row at which positions start again from 0

    Every document, null and empty texts included, ends with the end id, so each input row appears.
    Repeated rows are packed each. Documents are packed where they are read, without a shuffle.
    ``ranks_path`` is a rank file (default: one in the folder TOKENIZER_DIR), read on the driver.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    read = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"), F.spark_partition_id().alias("part"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, held, made = Encoder(ranks.value), [], 0, 0
        end = np.array([encoder.end], "<u2")

        def filled(part: int) -> Iterator[pa.RecordBatch]:
            nonlocal made
            rows = best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)
            for at in range(0, len(rows), 1000):
                out: list[tuple] = []
                for row in rows[at:at + 1000]:
                    own = [pieces[i] for i in row]
                    ends = np.cumsum([0, *(len(p[2]) for p in own)]).tolist()
                    ids = np.full(row_tokens, encoder.end, "<u2")
                    ids[:ends[-1]] = np.concatenate([p[2] for p in own])
                    out.append(((part << 33) + made, ids.tobytes(), ends[-1], [p[0] for p in own], [p[1] for p in own], ends, ends[:-1]))
                    made += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        names = ["row_id", "token_ids", "n_tokens", "doc_ids", "doc_offsets", "cu_seqlens", "position_resets"]
        types = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
        part = 0
        for batch in batches:
            for doc, text, where in zip(*(c.to_pylist() for c in batch.columns)):
                ids, part = np.concatenate([encoder.encode(text), end]), where
                pieces += [(doc, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= window_tokens:
                    yield from filled(part)
                    pieces.clear()
                    held = 0
        if pieces:
            yield from filled(part)

    return read.mapInArrow(pack, "row_id long, token_ids binary, n_tokens int, doc_ids array<long>, doc_offsets array<long>, "
                                 "cu_seqlens array<int>, position_resets array<int>")


def unpacked(packed: DataFrame) -> DataFrame:
    """Every segment again: doc_id, doc_offset and token_ids (binary). A document's segments by offset are its ids."""
    segment = F.explode(F.arrays_zip("doc_ids", "doc_offsets", "position_resets", F.slice("cu_seqlens", 2, F.size("doc_ids")).alias("ends")))
    return packed.select("token_ids", segment.alias("s")).select(
        F.col("s.doc_ids").alias("doc_id"), F.col("s.doc_offsets").alias("doc_offset"),
        F.substring("token_ids", 2 * F.col("s.position_resets") + 1, 2 * (F.col("s.ends") - F.col("s.position_resets"))).alias("token_ids"))
