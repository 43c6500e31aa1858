"""Words, lines and their hashes over whole Arrow batches of text.

The functions work on the UTF-8 bytes of a string column at once, so no
Python loop touches single words. A word is a run of bytes other than the
six ASCII blanks (space and 0x09 to 0x0D); a null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 18

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.Generator(np.random.PCG64(20240229))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: One random number per byte value; in FOLDED, A-Z share those of a-z.
EXACT = _random.integers(1, 2**64, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK_BYTES), _powers(_BASE_INVERSE, 2 * _BLOCK_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 4 MB of the column, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end last."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of its first word, with the count last.

    ``blank`` flags the bytes that separate words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~blank[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line between newlines, and for each text the number of its first line.

    Every text has one line more than newlines, so an empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    return starts, ends, np.searchsorted(breaks, offsets) + np.arange(len(offsets))


def sums_before(flags: np.ndarray) -> np.ndarray:
    """Running totals, starting from 0, so that a span's sum is a difference of two entries."""
    out = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def code_points(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character."""
    return (data & 0xC0) != 0x80


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hashes of ascending, non-overlapping byte spans; equal bytes (by ``table``) have equal hashes."""
    out = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        begin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, begin + _BLOCK_BYTES, side="right")))
        part = data[begin : ends[high - 1]]
        up, down = (_UP, _DOWN) if len(part) < len(_UP) else (_powers(_BASE, len(part) + 1), _powers(_BASE_INVERSE, len(part) + 1))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(table[part] * up[: len(part)], out=sums[1:])
        at = starts[low:high] - begin
        out[low:high] = (sums[ends[low:high] - begin] - sums[at]) * down[at]
        low = high
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring word hashes, one per start, ignoring text borders."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + count]
    return mix(out)


def window_hasher(words: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function from a size to the hashes of all windows of so many words, at the same cost for every size."""
    up, down = _powers(_BASE, len(words) + 1), _powers(_BASE_INVERSE, len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return lambda size: mix((sums[size:] - sums[: len(sums) - size]) * down[: len(sums) - size])


def within(first_word: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie in one text; one flag per start, as in ``window_hashes``."""
    total = int(first_word[-1])
    inside = np.ones(total, dtype=bool)
    for k in range(1, size):
        at = first_word[1:] - k
        inside[at[at >= first_word[:-1]]] = False
    return inside[: max(0, total - size + 1)]


def per_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, for comparisons inside each text."""
    return mix(hashes + owner.astype(np.uint64) * _BASE)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
