"""Periodic runs: stretches of text that say one word sequence over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that holds its period several times and that no neighbouring word
extends. Every word of a run occurs several times in it, so texts are first
split at words that are too rare within their segment, again and again until
nothing changes; ordinary prose falls apart at once. Only what is left is
scanned for lags at which it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm import text as tx

#: Rounds of splitting after which the scan takes the segments as they are. The runs found are the same; this only
#: bounds the work on texts that lose a word a round.
_MAX_ROUNDS = 64

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def split_at_rare_words(words: np.ndarray, owner: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be part of a run, and the segment of each, numbered upwards.

    ``words`` are hashes and ``owner`` numbers their texts. A segment is a
    stretch of at least ``min_words`` words of one text, each of which occurs
    at least ``min_repeats`` times in it.
    """
    places, segment = np.arange(len(words)), owner
    for _ in range(_MAX_ROUNDS):
        _, which, counts = np.unique(tx.per_text(words[places], segment), return_inverse=True, return_counts=True)
        kept = np.flatnonzero(counts[which] >= min_repeats)
        begins = np.ones(len(kept), dtype=bool)
        begins[1:] = (np.diff(places[kept]) != 1) | (np.diff(segment[kept]) != 0)
        numbers = np.cumsum(begins) - 1
        long = np.bincount(numbers, minlength=1)[numbers] >= min_words
        stable = len(kept) == len(places) and long.all()
        places, segment = places[kept[long]], numbers[long]
        if stable or not len(places):
            break
    return places, segment


def _doubled(windows: np.ndarray, width: int) -> np.ndarray:
    """Hashes of windows twice as long, from those of ``width`` words."""
    second = np.zeros(len(windows), dtype=np.uint64)
    second[: max(0, len(windows) - width)] = windows[width:]
    return tx.mix(windows * np.uint64(3) + second)


def _lags(windows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How far ahead the window at each place of ``at`` comes next; 0 if it doesn't, and everywhere else."""
    lags = np.zeros(len(windows), dtype=np.int64)
    order = at[np.argsort(windows[at], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    lags[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return lags


def scan_lags(words: np.ndarray, segment: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """The runs inside segments, as rows (first word, length, period) in no order.

    Inside a run, a window at least as long as the period comes next exactly
    one period ahead. So windows of w words find the periods above w / 2 and
    up to w, the first windows all shorter ones too, and the work grows with
    n log² n instead of words times lags.
    """
    found = [np.zeros((0, 3), dtype=np.int64)]
    places, windows, width, below = np.arange(len(words)), tx.per_text(words, segment), 1, 0
    while 4 * width <= min_words:
        windows, width = _doubled(windows, width), 2 * width
    while len(windows) >= width:
        lags = _lags(windows, np.flatnonzero(segment[width - 1 :] == segment[: len(segment) - width + 1]))
        at = np.flatnonzero((lags > below) & (lags <= width))
        if len(at):
            first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lags[at]) != 0)))
            last = np.append(first[1:], len(at)) - 1
            period = lags[at[first]]
            length = at[last] - at[first] + width + period
            runs = np.stack([places[at[first]], length, period], axis=1)
            found.append(runs[length >= np.maximum(min_words, min_repeats * period)])
        below = width
        longer = np.bincount(segment)[segment] >= min_repeats * (below + 1)
        places, windows, segment, width = places[longer], _doubled(windows, width)[longer], segment[longer], 2 * width
    return np.concatenate(found)


def periodic_runs(words: np.ndarray, first: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """All runs of some texts, as rows (first word, length, period) by first word, then period.

    ``words`` has the word hashes of all texts in a row and ``first`` the
    number of each text's first word, with the count last.
    """
    places, segment = split_at_rare_words(words, tx.owners(first), min_words, min_repeats)
    runs = scan_lags(words[places], segment, min_words, min_repeats)
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts with only the first period of each run, and one space between words."""
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    text = np.searchsorted(first, kept, side="right")
    spaces = ends[kept[:-1][text[1:] == text[:-1]]]
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    marks[starts[kept]] = 1
    marks[ends[kept]] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    inside[spaces] = True
    out = data.copy()
    out[spaces] = 32
    sizes = tx.sums_before(inside)[offsets]
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(out[inside]))


def collapse_periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the periodic runs of every text of ``docs`` (doc_id, text) and say each of them once.

    A run has at least ``min_words`` words and ``min_repeats`` (three or
    more) periods. Returns one row per input row, in place: doc_id; runs, an
    array of (start, length, period) counted in words from 0, by start, then
    period; and text, the words without those that a run repeats, joined by
    single spaces. A null or empty text has no runs and becomes an empty one.
    Repeated rows are treated alike, and further columns are ignored. Words
    are compared by 64-bit hashes.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three periods")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            data, offsets = tx.utf8(part.column("text"))
            starts, ends, first = tx.word_spans(data, offsets)
            runs = periodic_runs(tx.span_hashes(data, starts, ends), first, min_words, min_repeats)
            text = np.searchsorted(first, runs[:, 0], side="right") - 1
            listed = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - first[text], runs[:, 1], runs[:, 2])], RUN.names)
            bounds = np.searchsorted(runs[:, 0], first).astype(np.int32)
            columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), listed), without_repeats(data, offsets, starts, ends, first, runs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("text", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
