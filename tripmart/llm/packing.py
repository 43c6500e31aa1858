"""Packing tokenised documents into sequences of a fixed window.

Documents are cut at every full window, which leaves one shorter piece each.
How often each length occurs is a histogram of bounded size, and the whole
plan is made on it: combinations of a few lengths that fill a window are
enumerated, non-negative least squares finds how often to repeat each, and
what rounding leaves is packed greedily. Pieces then find their places by
their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripmart.llm import text as tx
from tripmart.llm.nnls import non_negative_least_squares
from tripmart.llm.store import checkpointed

WINDOW = 2048
#: Lengths are planned in steps of so many tokens.
STEP = 16
#: Most pieces in an enumerated combination.
DEPTH = 4

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """The encoder of a byte-level BPE vocabulary in a ``tokenizer.json`` file.

    Its ids are those of the ``tokenizers`` library, at several times the
    speed. With ``allowed_special="all"``, the string of an added token inside
    a text becomes that token, as it does there.
    """
    import tiktoken

    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printed}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printed)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> list[int]:
    """The ids of a text by the tokenizer in ``path``, without special tokens around it."""
    try:
        return byte_bpe(path).encode(text, allowed_special="all")
    except ValueError:
        # Its search gives up on about a million blanks in a row.
        return _plain_tokenizer(path).encode(text, add_special_tokens=False).ids


_PIECES = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    tokenizer = SparkFiles.get(tokenizer_file)
    for part in tx.sliced(batches):
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            ids = np.array([*token_ids(tokenizer, text or ""), end_id], dtype="<u4")
            rows += [(doc_id, at, len(ids[at : at + window]), zlib.crc32(ids[at : at + window]), len(ids)) for at in range(0, len(ids), window)]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], _PIECES.names)


def _combinations(total: int, depth: int, most: int) -> Iterator[tuple[int, ...]]:
    """Descending tuples of at most ``depth`` numbers up to ``most`` that add up to ``total``."""
    if total <= most:
        yield (total,)
    if depth > 1:
        for head in range(min(most, total - 1), (total - 1) // depth, -1):
            for rest in _combinations(total - head, depth - 1, head):
                yield (head, *rest)


def plan_sequences(counts: np.ndarray, depth: int = DEPTH) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences, as (lengths, repeats), that use up a histogram.

    ``counts[k]`` is the number of pieces of length k, and the last length
    fills a sequence. Every piece is used once.
    """
    full, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan = [((full,), int(left[full]))]
    left[full] = 0
    shapes = [c for c in _combinations(full, depth, full - 1) if all(left[k] for k in c)]
    if shapes:
        matrix = np.zeros((full + 1, len(shapes)), dtype=np.float32)
        for column, lengths in enumerate(shapes):
            np.add.at(matrix[:, column], list(lengths), 1)
        repeats = np.floor(non_negative_least_squares(matrix, left.astype(np.float32))).astype(np.int64)
        for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths = shapes[column]
            times = min(int(repeats[column]), *(int(left[k]) // lengths.count(k) for k in lengths))
            if times:
                plan.append((lengths, times))
                np.subtract.at(left, list(lengths), times)
    while left.any():
        room, lengths, spare = full, [], left.copy()
        while room and (fits := np.flatnonzero(spare[: room + 1])).size:
            lengths.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= int(fits[-1])
        times = min(int(left[k]) // lengths.count(k) for k in set(lengths))
        plan.append((tuple(lengths), times))
        np.subtract.at(left, lengths, times)
    return [(lengths, times) for lengths, times in plan if times]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW, step: int = STEP, depth: int = DEPTH) -> DataFrame:
    """Places for the tokens of ``docs`` (doc_id, text) in sequences of ``window`` tokens.

    ``tokenizer`` is the ``tokenizer.json`` of a byte-level BPE; Spark ships
    it to the executors. ``end_id`` follows every text, so a null or empty
    text has one token. One row per piece: doc_id, start (tokens of the
    document before it), length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset in that sequence.
    Each input row is packed on its own, with a null doc_id and repeated rows
    too. The driver only sees how often each length occurs.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rsplit("/", 1)[-1]
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lambda batches: _cut(batches, name, end_id, window), _PIECES)
    pieces = checkpointed(pieces.withColumn("size", F.ceil(F.col("length") / step).cast("int")))
    counts = np.zeros(math.ceil(window / step) + 1, dtype=np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        counts[size] = count

    # Ranks: numbered inside small groups, then moved on by what the groups before hold.
    groups = 1 + math.isqrt(int(counts.sum()))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = grouped.groupBy("size", "part").count().select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    inside = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(inside) - 1).join(skipped, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("skipped"))

    slots, sequence, taken = [], 0, np.zeros(len(counts), dtype=np.int64)
    for lengths, times in plan_sequences(counts, depth):
        for slot, size in enumerate(lengths):
            slots.append((size, int(taken[size]), int(taken[size]) + times, sequence, slot))
            taken[size] += times
        sequence += times
    places = spark.createDataFrame(slots, "size int, low long, high long, first_sequence long, slot int")
    placed = ranked.join(F.broadcast(places), "size").where("rank >= low and rank < high").withColumn("sequence_id", F.expr("first_sequence + rank - low"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*_PIECES.names, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
