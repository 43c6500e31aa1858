"""Lines that several documents share, kept only in the first of them.

A line's key is the line without outer blanks and with A-Z lower-cased. The
keys are sorted over the cluster by hash, document and line number, and one
streaming pass finds the first document of each. What comes back per
document is a compressed bitmap of the lines to keep; texts don't take part
in the sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx

MIN_CHARS = 10


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and line number of every line whose key has ``min_chars`` characters."""
    starts, ends, first = tx.line_spans(data, offsets)
    solid = np.flatnonzero(~tx.BLANK[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    owner = tx.owners(first)
    number = np.arange(len(starts)) - first[:-1][owner]
    some = np.flatnonzero(high > low)
    starts, ends = solid[low[some]], solid[high[some] - 1] + 1
    points = tx.sums_before(tx.code_points(data))
    long = points[ends] - points[starts] >= min_chars
    return tx.span_hashes(data, starts[long], ends[long], tx.FOLDED), owner[some[long]], number[some[long]]


_KEYS = T.StructType([
    T.StructField("place", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("dropped", T.BooleanType()),
])


def _keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Line keys to sort. A line that a smaller document of the same batch also has is settled here.

    Settled lines get a random place in the sort, so a line found in a large
    part of all documents doesn't fill one partition.
    """
    for part in tx.sliced(batches):
        data, offsets = tx.utf8(part.column("text"))
        ids = part.column("doc_id").to_numpy(zero_copy_only=False)
        hashes, owner, number = _line_keys(data, offsets, min_chars)
        docs = ids[owner]
        order = np.lexsort((docs, hashes))
        hashes, docs, owner, number = hashes[order], docs[order], owner[order], number[order]
        head = np.ones(len(hashes), dtype=bool)
        head[1:] = hashes[1:] != hashes[:-1]
        smallest = docs[head][np.cumsum(head) - 1] if len(docs) else docs
        dropped = docs != smallest
        place = np.where(dropped, tx.mix(tx.per_text(hashes, docs)), hashes).view(np.int64)
        version = part.column("version").to_numpy(zero_copy_only=False)[owner]
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(docs), pa.array(version), pa.array(number.astype(np.int32)), pa.array(dropped)], _KEYS.names)


def _not_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From keys sorted by place and document, the lines whose document isn't the first with that key."""
    last_place = last_doc = None
    for batch in batches:
        settled = batch.column("dropped").to_numpy(zero_copy_only=False)
        place, docs = batch.column("place").to_numpy(), batch.column("doc_id").to_numpy()
        open_rows = np.flatnonzero(~settled)
        drop = settled.copy()
        if len(open_rows):
            place, docs = place[open_rows], docs[open_rows]
            head = np.ones(len(place), dtype=bool)
            head[1:] = place[1:] != place[:-1]
            first = docs[head]
            if last_place is not None and place[0] == last_place:
                first[0] = last_doc
            first = first[np.cumsum(head) - 1]
            drop[open_rows] = docs != first
            last_place, last_doc = place[-1], first[-1]
        yield batch.select(["doc_id", "version", "line_no"]).filter(pa.array(drop))


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped):
    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones((int(lines.max()) // 8 + 1) * 8, dtype=np.uint8)
        keep[lines] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Bitmaps of the lines to keep, for the documents of ``docs`` (doc_id, text) that lose any.

    A line goes if its key has at least ``min_chars`` characters and a
    document with a smaller doc_id holds the same key. Columns: doc_id,
    version (hash of the text, which tells rows of equal doc_id apart),
    n_dropped, keep_bitmap (zlib; first line in the highest bit; lines beyond
    the last bit stay). Rows of equal doc_id count as one document. Rows
    without doc_id take no part. Keys are compared by 64-bit hash.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null and text != ''")
    keys = rows.mapInArrow(lambda batches: _keys(batches, min_chars), _KEYS)
    ordered = keys.repartitionByRange("place").sortWithinPartitions("place", "doc_id", "line_no")
    lost = ordered.mapInArrow(_not_first, T.StructType(_KEYS.fields[1:4]))
    lines = lost.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("lines"))
    return lines.select("doc_id", "version", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep_bitmap"))


@F.pandas_udf(T.StringType())
def _kept_text(text, bitmap):
    def kept(value: str, packed: bytes) -> str:
        lines = value.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[: len(lines)]
        return "\n".join([*compress(lines, keep), *lines[len(keep) :]])

    return pd.Series([value if packed is None else kept(value, packed) for value, packed in zip(text, bitmap)], dtype=object)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus n_lines (before) and n_dropped.

    Every input row stays, even if its text becomes empty. A null text is
    returned as an empty one, which has one line. See ``keep_bitmaps`` for
    the rule. Own columns n_lines and n_dropped of ``docs`` are replaced.
    """
    # The input row travels as one struct, so none of its names can clash.
    rows = docs.drop("n_lines", "n_dropped").select(F.struct("*").alias("row"))
    marks = keep_bitmaps(docs, min_chars).hint("shuffle_hash")
    matched = rows.join(marks, (F.col("row.doc_id").cast("long") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version")), "left")
    text = F.coalesce("row.text", F.lit(""))
    return matched.select(
        F.col("row").withField("text", _kept_text(text, F.col("keep_bitmap"))).alias("row"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")
