"""Elias-Fano coding of monotone sequences, and files of arrays that tasks map into memory."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import numpy as np


class Pointers:
    """A non-decreasing sequence in about 2 + log2(range / length) bits a value, read by random access.

    The low bits are packed side by side; the high bits are a unary bit string, in which the
    position of the i-th one, less i, is the i-th value's high part.
    """

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.low_bits, self.low, self.high, self.ranks = low_bits, low, high, ranks

    @staticmethod
    def encode(values: np.ndarray) -> Pointers:
        n, top = len(values), int(values[-1])
        low_bits = min(7, max(0, (top // n).bit_length() - 1))
        bits = values[:, None] >> np.arange(low_bits)[None, ::-1] & 1
        low = np.append(np.packbits(bits.astype(np.uint8)), np.zeros(2, np.uint8))
        unary = np.zeros(-(-((top >> low_bits) + n) // 64) * 64, np.uint8)
        unary[(values >> low_bits) + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]]).astype("<u4")
        return Pointers(low_bits, low, high, ranks)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, i, "right") - 1
        left, bits, at = i - self.ranks[word], self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            skip = left >= ones
            left = left - np.where(skip, ones, 0)
            bits = np.where(skip, bits >> np.uint64(width), bits)
            at = at + np.where(skip, width, 0)
        value = at - i
        if self.low_bits:
            bit = i * self.low_bits
            pair = self.low[bit >> 3].astype(np.int64) << 8 | self.low[(bit >> 3) + 1]
            value = value << self.low_bits | pair >> (16 - self.low_bits - (bit & 7)) & (1 << self.low_bits) - 1
        return value


def _local(path: str) -> str | None:
    """The plain path if it lies in a mounted folder, else None."""
    plain = re.sub("^file:(//)?(?=/)", "", path)
    return plain if plain.startswith("/") else None


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> tuple[str, list[tuple[str, str, int, int]]]:
    """Write arrays to a new file of a shared folder; its path and (name, type, offset, length) of each.

    Each attempt of a task writes its own file, and only the path it returns is read.
    """
    path, layout, at = f"{folder.rstrip('/')}/{uuid.uuid4().hex}", [], 0
    if local := _local(path):
        os.makedirs(os.path.dirname(local), exist_ok=True)
        out = open(local, "xb")
    else:
        from pyarrow import fs

        store, own = fs.FileSystem.from_uri(path)
        store.create_dir(own.rpartition("/")[0])
        out = store.open_output_stream(own)
    with out:
        for name, array in arrays.items():
            data = np.ascontiguousarray(array).tobytes()
            data += bytes(-len(data) % 8)
            layout.append((name, array.dtype.str, at, len(array)))
            out.write(data)
            at += len(data)
    return path, layout


def map_arrays(path: str, layout: list[tuple[str, str, int, int]]) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory. From a remote store the file is first copied to an unnamed local one."""
    if local := _local(path):
        whole = np.memmap(local, np.uint8, "r")
    else:
        from pyarrow import fs

        store, own = fs.FileSystem.from_uri(path)
        copy = tempfile.TemporaryFile()
        with store.open_input_stream(own) as source:
            while data := source.read(8 << 20):
                copy.write(data)
        copy.flush()
        whole = np.memmap(copy, np.uint8, "r")
    return {name: whole[at:at + n * np.dtype(kind).itemsize].view(kind) for name, kind, at, n in layout}
