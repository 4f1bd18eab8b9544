"""Vectorised reading of text columns as UTF-8 bytes.

The text operators look at every byte of every document. They take a column
as Arrow hands it over, one buffer of UTF-8 bytes with row offsets, and work
on slices of a few megabytes with NumPy, so no Python object is made per
document, word or character. Memory is bounded by the slice, or by the
longest single document where that is longer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# ASCII white space: a space and the control characters from tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Letters, digits and every byte of a character beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
WORD[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15


def return_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks, and what each keeps adds up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes.

    Yields the first row's number, the bytes, and the rows' offsets in them
    (one more than there are rows). A null row has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    return_memory()


def without_signs(data: np.ndarray) -> np.ndarray:
    """The same bytes, with blanks for typographic quotes, dashes and spaces beyond ASCII.

    These are the characters U+2000 to U+207F, the non-breaking space and the
    angle quotes. The number of bytes stays.
    """
    three, two = np.flatnonzero(data[:-2] == 0xE2), np.flatnonzero(data[:-1] == 0xC2)
    three = three[(data[three + 1] | 1) == 0x81]
    two = two[np.isin(data[two + 1], [0xA0, 0xAB, 0xBB])]
    if len(three) or len(two):
        data = data.copy()
        for at in (three, three + 1, three + 2, two, two + 1):
            data[at] = 0x20
    return data


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal high or low bits are chance."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64, for i up to at least n."""
    if len(_powers[0]) <= n:
        size = 1 << int(n + 1).bit_length()
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of bytes of a class: their starts, ends and rows.

    ``inside`` tells for each of the 256 byte values whether it belongs to a
    word. No word reaches over the end of a row.
    """
    mask = inside[data]
    opens = mask.copy()
    opens[1:] &= ~mask[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    opens[cuts] = mask[cuts]
    closes = np.empty(len(mask), bool)
    if len(mask):
        closes[:-1] = mask[:-1] & (~mask[1:] | opens[1:])
        closes[-1] = mask[-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand."""
    powers, inverse = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def row_counts(rows: np.ndarray, n: int) -> np.ndarray:
    """Words of each row, and with them where each row's words begin."""
    return np.searchsorted(rows, np.arange(n + 1), "left")
