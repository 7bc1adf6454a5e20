"""Text columns as flat byte arrays: bounded blocks, words and word hashes.

Operators that look at every word of a corpus work on the UTF-8 bytes of many
texts at once, with numpy, inside ``mapInArrow``.  A null text counts as empty.
Blocks hold about ``BLOCK_BYTES`` bytes, so memory does not depend on how many
texts an Arrow batch carries; one longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19

# ASCII white space that separates words: space and \x09-\x0D.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = {"up": _powers(_BASE, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _tables["up"], _tables["down"]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with at most ``limit`` text bytes.

    Yields the rows, the bytes of their texts and the row offsets into them.
    """
    for batch in batches:
        data, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                   offsets[start:end + 1] - offsets[start])
            start = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes that stay within one row.

    Returns the runs' starts and ends, and for each row the index of its first
    run (with the number of runs at the end).
    """
    edges = np.zeros(len(inside) + 1, dtype=bool)
    edges[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:-1]
    finishes[:-1] &= ~inside[1:] | edges[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """White-space separated words; see :func:`runs`."""
    return runs(~SPACE[data], offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes.

    The spans must be in order of their starts.  Prefix sums of a polynomial
    give all of them at once, a bounded stretch of bytes at a time.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(int(np.searchsorted(starts, origin + BLOCK_BYTES)), first + 1)
        part = slice(first, last)
        stretch = data[origin:max(ends[part].max(), origin + 1)]
        up, down = _power_tables(len(stretch) + 1)
        total = np.zeros(len(stretch) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[stretch] * up[:len(stretch)], out=total[1:])
        begin = starts[part] - origin
        out[part] = (total[ends[part] - origin] - total[begin]) * down[begin]
        first = last
    return mix(out)


def row_share(df: DataFrame) -> Column:
    """A number from 0 to 1 drawn from all columns of a row, the same in every run.

    Copies of a text are drawn apart as long as their rows differ in anything.
    """
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.pmod(F.xxhash64(*hashable), F.lit(1 << 20)) / F.lit(float(1 << 20))


def sample_share(texts: DataFrame, most: int, chars: int, text: str = "text", length: str | None = None) -> float:
    """The share of rows to draw for about ``most`` texts with no more than ``chars`` characters in all.

    ``length`` names a column with the texts' lengths, if there is one.
    """
    size = texts.agg(F.count(F.lit(1)).alias("texts"), F.sum(length or F.length(text)).alias("chars")).first()
    return min(1.0, most / max(size["texts"], 1), chars / max(size["chars"] or 0, 1))
