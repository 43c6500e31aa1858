"""Benchmark passages inside documents, found by greedy string tiling.

Runs of a few words that a document shares with a benchmark text are seeds.
Seeds that continue each other form matches, and the longest match that
doesn't overlap an earlier one becomes a tile, again and again. A text whose
words are mostly under tiles has leaked, in whatever order its parts appear.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx

MIN_MATCH = 5
COVERAGE = 0.5
#: Benchmark texts are sent to the executors in blocks of so many characters.
BLOCK_CHARS = 4_000_000
#: Most pairs of equal seeds that are listed at once. A text with more is tiled without listing them.
SEED_PAIRS = 1 << 20
_FILTER_BITS = 22


class Seeds:
    """The word runs of one block of benchmark texts, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.size, self.items = size, np.array([item for item, _ in items], dtype=np.int64)
        data, offsets = tx.utf8(pc.utf8_lower(pa.array([text for _, text in items], pa.string())))
        starts, ends, self.first = tx.word_spans(data, offsets)
        self.words = tx.span_hashes(data, starts, ends)
        hashes = tx.window_hashes(self.words, size)
        place = np.flatnonzero(tx.within(self.first, size))
        order = np.argsort(hashes[place], kind="stable")
        self.place, self.hashes = place[order], hashes[place][order]
        self.owner = tx.owners(self.first)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[(self.hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def pairs(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item number, tiled words, tiles) for all texts that share a seed with an item."""
        data, offsets = tx.utf8(pc.utf8_lower(column))
        starts, ends, first = tx.word_spans(data, offsets)
        words = tx.span_hashes(data, starts, ends)
        hashes = tx.window_hashes(words, self.size)
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        keep = (high > low) & tx.within(first, self.size)[at]
        at, low, high = at[keep], low[keep], high[keep]
        text = np.searchsorted(first, at, side="right") - 1
        pairs = np.bincount(text, weights=high - low, minlength=len(first) - 1)
        repetitive = pairs > SEED_PAIRS
        for number in np.flatnonzero(repetitive):
            yield from self._repetitive(int(number), words[first[number] : first[number + 1]], np.unique(low[text == number]))
        part = np.where(repetitive, -1, np.cumsum(np.where(repetitive, 0, pairs)) // SEED_PAIRS)[text]
        for number in np.unique(part[part >= 0]):
            chosen = part == number
            yield from self._listed(first, at[chosen], low[chosen], (high - low)[chosen])

    def _repetitive(self, text: int, words: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``pairs`` of one text with many repeats; ``seeds`` has the first place of each seed that it shares."""
        ends = np.searchsorted(self.hashes, self.hashes[seeds], "right")
        items = np.unique(np.concatenate([self.owner[self.place[low:high]] for low, high in zip(seeds, ends)]))
        for item in items.tolist():
            tiled = tile_by_search(words, self.words[self.first[item] : self.first[item + 1]], self.size)
            yield text, item, sum(tiled), len(tiled)

    def _listed(self, first: np.ndarray, at: np.ndarray, low: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``pairs`` from all pairs of equal seeds: ours at ``at``, theirs ``count`` from ``low`` on."""
        ours = np.repeat(at, count)
        theirs = self.place[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        text, item = np.searchsorted(first, ours, side="right") - 1, self.owner[theirs]
        # Seeds that follow each other on one diagonal are one match.
        order = np.lexsort((ours, ours - theirs, item, text))
        ours, theirs, text, item = ours[order], theirs[order], text[order], item[order]
        head = np.ones(len(ours), dtype=bool)
        head[1:] = (np.diff(ours) != 1) | (np.diff(theirs) != 1) | (np.diff(text) != 0) | (np.diff(item) != 0)
        begin = np.flatnonzero(head)
        length = np.diff(np.append(begin, len(ours))) + self.size - 1
        ours, theirs, text, item = ours[begin], theirs[begin], text[begin], item[begin]
        groups = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0)))
        for a, b in zip(groups, np.append(groups[1:], len(text))):
            tiled = tile(zip(ours[a:b].tolist(), theirs[a:b].tolist(), length[a:b].tolist()), self.size)
            yield int(text[a]), int(item[a]), sum(tiled), len(tiled)


def tile(matches: Iterator[tuple[int, int, int]], least: int) -> list[int]:
    """Lengths of the tiles that greedy tiling makes of matches (place here, place there, length), longest first."""
    queue = [(-length, ours, theirs) for ours, theirs, length in matches]
    heapq.heapify(queue)
    here, there, tiles = set(), set(), []
    while queue:
        length, ours, theirs = heapq.heappop(queue)
        free = [k for k in range(-length) if ours + k not in here and theirs + k not in there]
        if len(free) == -length:
            here.update(range(ours, ours - length))
            there.update(range(theirs, theirs - length))
            tiles.append(-length)
            continue
        # Partly taken: its free stretches come back as shorter matches.
        breaks = [0, *(k for k in range(1, len(free)) if free[k] != free[k - 1] + 1), len(free)]
        for a, b in zip(breaks, breaks[1:]):
            if b - a >= least:
                heapq.heappush(queue, (a - b, ours + free[a], theirs + free[a]))
    return tiles


def tile_by_search(ours: np.ndarray, theirs: np.ndarray, least: int) -> list[int]:
    """What ``tile`` gives for two sequences of word hashes, in memory that grows with their lengths only.

    The longest match of free words is searched by halving, with rolling
    hashes of one window size at a time.
    """
    sides = [(tx.window_hasher(words), np.zeros(len(words), dtype=bool)) for words in (ours, theirs)]

    def match(size: int) -> tuple[int, int] | None:
        """The first places, here and then there, of an equal window of free words."""
        free = []
        for hasher, taken in sides:
            used = tx.sums_before(taken)
            place = np.flatnonzero(used[size:] == used[: len(used) - size])
            free.append((place, hasher(size)[place]))
        (here, mine), (there, other) = free
        common = np.flatnonzero(np.isin(mine, other))
        return (int(here[common[0]]), int(there[np.argmax(other == mine[common[0]])])) if len(common) else None

    tiles, longest = [], min(len(ours), len(theirs))
    while longest >= least:
        found, low = match(longest), least
        if not found:
            high = longest
            while low < high:
                middle = (low + high) // 2
                low, high = (middle + 1, high) if match(middle) else (low, middle)
            longest = low - 1
            continue
        for (_, taken), start in zip(sides, found):
            taken[start : start + longest] = True
        tiles.append(longest)
    return tiles


def _blocks(benchmark: DataFrame, min_match: int, block_chars: int) -> Iterator[Seeds]:
    """Benchmark texts in blocks of bounded size; only one block at a time is on the driver."""
    items, chars = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        items.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if chars >= block_chars:
            yield Seeds(items, min_match)
            items, chars = [], 0
    if items:
        yield Seeds(items, min_match)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, coverage: float = COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold a text of ``benchmark`` (item_id, text).

    One row for each document and item of whose words at least the share
    ``coverage`` lies under tiles: doc_id, item_id, item_words, tiled_words,
    n_tiles, coverage. Tiles have ``min_match`` words or more, so shorter
    items are never found. Words are split at ASCII blanks and compared in
    lower case. Null texts and null item_ids match nothing; rows without
    doc_id are reported with a null one. Repeated rows are reported each, and
    further columns are ignored. Documents stay where they are: every
    block of benchmark texts is sent to them.
    """
    context = docs.sparkSession.sparkContext
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("item_id", "item_words", "tiled_words", "n_tiles"))])

    def leaks(seeds: Seeds) -> DataFrame:
        shared = context.broadcast(seeds)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            sizes = np.diff(block.first)
            for part in tx.sliced(batches):
                found = [(t, int(block.items[i]), int(sizes[i]), tiled, n) for t, i, tiled, n in block.pairs(part.column("text")) if tiled >= coverage * sizes[i]]
                if found:
                    texts, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(texts)), *(pa.array(c, pa.int64()) for c in rest)], schema.names)

        return docs.select("doc_id", "text").mapInArrow(match, schema)

    parts = [leaks(seeds) for seeds in _blocks(benchmark, min_match, block_chars)]
    found = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return found.withColumn("coverage", F.col("tiled_words") / F.col("item_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, coverage: float = COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the rows that ``find_leaks`` would report, with no shuffle. Other columns stay as they are."""
    context = docs.sparkSession.sparkContext

    def clean(shared: Broadcast) -> Column:
        @F.pandas_udf(T.BooleanType())
        def flags(text: pd.Series) -> pd.Series:
            block, out, done = shared.value, np.ones(len(text), dtype=bool), 0
            sizes = np.diff(block.first)
            for part in tx.sliced([pa.RecordBatch.from_arrays([pa.array(text, pa.string())], ["text"])]):
                for t, item, tiled, _ in block.pairs(part.column("text")):
                    out[done + t] &= tiled < coverage * sizes[item]
                done += part.num_rows
            return pd.Series(out)

        return flags("text")

    for seeds in _blocks(benchmark, min_match, block_chars):
        docs = docs.where(clean(context.broadcast(seeds)))
    return docs
