"""Batches of texts as NumPy arrays of UTF-8 bytes.

Spark hands Python tasks Arrow batches.  The functions here look at the bytes
of all texts of a batch at once, so tasks find, hash and count words without a
Python loop over them.  Batches are cut into slices of whole texts first, which
bounds a task's memory by the slice size or the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.session import ship_with_tasks

SLICE_BYTES = 4 << 20
#: Size of the bitmaps of hashes, as a power of two.
BITMAP_BITS = 24

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on all bits given."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part holds one text or at most ``limit`` bytes of text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one entry more); null is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and stop, and the number of the first word of each text (one entry more).

    Words are runs without ASCII white space; none crosses from one text to the next.
    """
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, stops, np.searchsorted(starts, bounds)


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one pass over the bytes."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        n = len(data) + 1
        factor = _ODD + np.uint64(2 * seed)
        inverse = np.uint64(pow(int(factor), -1, 1 << 64))
        values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)[data]
        self._down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, inverse, np.uint64)]))
        up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, factor, np.uint64)]))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:-1], dtype=np.uint64)])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._down[starts] + (stops - starts).astype(np.uint64))

    def of_all(self, size: int) -> np.ndarray:
        """The hashes of all spans of ``size`` bytes, by where they start."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n] + np.uint64(size))


def by_slot(hashes: np.ndarray) -> np.ndarray:
    """For each value of the top 20 bits, the first of the sorted ``hashes`` with at least that value."""
    return np.searchsorted(hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)


def find_sorted(values: np.ndarray, hashes: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted ``hashes``, and where they are there."""
    slot = (values >> np.uint64(44)).astype(np.int32)
    at, end = slots[slot], slots[slot + 1]
    which = np.flatnonzero(at < end)
    at, end = at[which], end[which]
    found, places = [], []
    while len(which):
        ok = hashes[at] == values[which]
        found.append(which[ok])
        places.append(at[ok])
        more = ~ok & (at + 1 < end)
        which, at, end = which[more], at[more] + 1, end[more]
    if not found:
        return which, which
    return np.concatenate(found), np.concatenate(places)


def hash_bitmap(rows: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits with the leading bits of all hashes in a column, to sift others out before a join."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    marks = (
        rows.groupBy(F.shiftright(slot, 6).alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those of the bitmap; the others aren't."""
    place = hashes >> np.uint64(64 - (len(bitmap).bit_length() + 5))
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def ngram_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of each text's first run (one entry more)."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = (total ^ words[at + k]) * _ODD + np.uint64(k + 1)
        total ^= total >> np.uint64(29)
    return mix(total), bounds


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of runs of ``values``; ``first`` as ``find_words`` gives it."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def add_text_columns(
    docs: DataFrame, text: str, columns: list[T.StructField], compute: Callable[[pa.Array, pa.RecordBatch], list],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from slices of its text column, of ``limit`` bytes each.

    A column of ``docs`` with the name of a new one gives way to it.
    """
    names = {f.name.lower() for f in columns}
    old = [f for f in docs.schema.fields if f.name.lower() not in names]
    if text.lower() in names:
        raise ValueError("the text column can't be replaced")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, limit):
            kept = [part.column(part.schema.get_field_index(f.name)) for f in old]
            new = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(part.column(text), part)]
            yield pa.RecordBatch.from_arrays([*kept, *new], names=[f.name for f in [*old, *columns]])

    return docs.mapInArrow(run, T.StructType([*old, *columns]))


ship_with_tasks(__name__)
