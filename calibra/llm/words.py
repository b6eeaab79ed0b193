"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Spark hands a task batches of texts as Arrow columns. Their bytes lie in one buffer,
so word bounds, hashes and counts of all texts come from a few array operations, in
blocks small enough for the intermediate arrays to stay in the processor's cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that end at white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII digits and letters and of all other characters.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES), factor)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


@dataclass
class Texts:
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` are the bytes of text i."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rolling(self, lower: bool = False) -> np.ndarray:
        """Running sums from which ``span_hash`` takes the hash of any span of bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        np.cumsum(values * _power_tables(len(self.data) + 1)[0][: len(self.data)], out=sums[1:])
        return sums

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        pairs = zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True)
        return np.array([np.count_nonzero(flags[i:j]) for i, j in pairs], np.int64)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` takes the hash of any run of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    return mix((sums[stop] - sums[start]) * _power_tables(len(sums))[1][start])


@dataclass
class Words:
    """Words in text order; text i holds the words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in order, in blocks of about ``size`` bytes.

    A longer text makes a block of its own; NULL counts as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        bounds = offsets[row : end + 1]
        yield Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = end


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Maximal runs of ``letters`` bytes inside each text."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = letters[texts.data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = texts.bounds[1:-1]  # a word ends where its text ends, though the next one follows on
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    starts[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(stops) + 1, np.searchsorted(start, texts.bounds))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies inside one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _FACTOR + hashes[k : k + n]
    text = words.text
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    return first, mix(total[first])


def _slices(batch: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, batch.num_rows * size // max(size, batch.column(text).nbytes))
    for row in range(0, batch.num_rows, rows):
        yield batch.slice(row, rows)


def add_measures(
    frame: DataFrame, text: str, fields: str, measure: Callable[[pa.Array], dict[str, pa.Array]],
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """``frame`` with the columns that ``measure`` computes from its text column.

    ``fields`` declares the new columns. Input columns of the same names are replaced.
    Batches are cut into slices of about ``batch_bytes`` bytes of text.
    """
    names = re.findall(r"(?:^|, )(\w+) (?=\w)", re.sub(r"<[^()]*?>+", "", fields))
    kept = frame.drop(*(n for n in names if n != text))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, text, batch_bytes)):
            found = measure(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.values()], [*batch.schema.names, *found])

    return kept.mapInArrow(run, schema)
