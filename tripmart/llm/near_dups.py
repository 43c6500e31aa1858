"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are folded into one first. The rest get a
one-permutation MinHash signature: one hash per shingle, whose high part
picks a bin and whose value competes for the bin's minimum. Empty bins borrow
from bins chosen by a shared random sequence, which keeps the estimate
unbiased. Documents whose signatures agree on a whole band share a bucket,
and each bucket proposes a star: one centre against every other member. All
proposals are confirmed on the full shingle sets. Buckets whose members
remain apart propose another star around the member with the most links.
Then every pair of members that is still apart is compared: parity maps of the shingle sets give a lower bound of their
difference, and pairs within the bound are confirmed on the full sets too.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx
from tripmart.llm.components import connected_components
from tripmart.llm.store import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 28
ROWS_PER_BAND = 5
#: Rounds of stars, which leave few members apart for the full comparison.
_STAR_ROUNDS = 2
#: 64-bit words in a parity map.
_MAP_WORDS = 16
#: About how many members of a bucket are compared with as many others at a time.
_BLOCK = 2048


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (hashes, text numbers) sorted by text.

    A text of fewer than ``size`` words has one shingle, the whole of it; one without words has none.
    """
    data, offsets = tx.utf8(column)
    starts, ends, first = tx.word_spans(data, offsets)
    words, owner = tx.span_hashes(data, starts, ends, tx.FOLDED), tx.owners(first)
    full = np.flatnonzero(tx.within(first, size))
    hashes, texts = tx.window_hashes(words, size)[full], owner[full]
    lengths = np.diff(first)
    for length in range(1, size):
        short = np.flatnonzero(lengths == length)
        if len(short):
            runs = tx.window_hashes(words, length)[first[short]]
            hashes, texts = np.concatenate([hashes, tx.mix(runs + np.uint64(length))]), np.concatenate([texts, short])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], texts[new]


def signatures(hashes: np.ndarray, texts: np.ndarray, count: int, bins: int) -> np.ndarray:
    """One-permutation MinHash of each set: a row of ``bins`` minima, with empty bins filled from others."""
    empty = np.uint64(2**64 - 1)
    table = np.full(count * bins, empty, dtype=np.uint64)
    cell = texts * bins + ((hashes >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
    order = np.lexsort((tx.mix(hashes), cell))
    cell, hashes = cell[order], tx.mix(hashes[order])
    head = np.ones(len(cell), dtype=bool)
    head[1:] = cell[1:] != cell[:-1]
    table[cell[head]] = hashes[head]
    table = table.reshape(count, bins)
    out, attempt = table.copy(), 0
    rows, holes = np.nonzero((table == empty) & (table != empty).any(axis=1)[:, None])
    while len(rows):
        attempt += 1
        source = (tx.mix(holes.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        found = table[rows, source]
        full = found != empty
        out[rows[full], holes[full]] = found[full]
        rows, holes = rows[~full], holes[~full]
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for part in tx.sliced(batches):
        hashes, texts = shingle_sets(part.column("text"), size)
        count = part.num_rows
        sets = np.zeros((2, count), dtype=np.uint64)
        np.add.at(sets[0], texts, tx.mix(hashes))
        np.bitwise_xor.at(sets[1], texts, tx.mix(hashes + np.uint64(1)))
        table = signatures(hashes, texts, count, bands * rows).reshape(count, bands, rows)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (count, bands)).copy()
        for k in range(rows):
            keys = tx.mix(keys * np.uint64(31) + table[:, :, k])
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(np.bincount(texts, minlength=count)),
                *(pa.array(s.view(np.int64)) for s in sets),
                pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel())),
            ],
            _SKETCH.names,
        )


_SKETCH = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()),
    T.StructField("set_b", T.LongType()),
    T.StructField("buckets", T.ArrayType(T.LongType())),
])


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for part in tx.sliced(tx.sliced([batch], "text_a"), "text_b"):
            keys = [tx.per_text(*shingle_sets(part.column(c), size)[:2]) for c in ("text_a", "text_b")]
            texts = shingle_sets(part.column("text_a"), size)[1]
            common = np.bincount(texts[np.isin(keys[0], keys[1])], minlength=part.num_rows)
            union = part.column("size_a").to_numpy() + part.column("size_b").to_numpy() - common
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))


def _proposals(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """One star per bucket: its centre against each member that no link joins to it yet."""
    members = buckets
    if groups is not None:
        members = buckets.join(groups, "doc_id", "left").select(
            "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("part"), F.coalesce("links", F.lit(0)).alias("links")
        )
    else:
        members = members.select("bucket", "doc_id", F.col("doc_id").alias("part"), F.lit(0).alias("links"))
    rank = F.struct("links", F.xxhash64("doc_id", "bucket"))
    centres = members.groupBy("bucket").agg(
        F.max_by(F.struct("doc_id", "part"), rank).alias("centre"), F.min("part").alias("low"), F.max("part").alias("high")
    ).where("low < high").select("bucket", "centre")
    return (
        members.join(centres, "bucket").where("part != centre.part")
        .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct()
    )


def parity_maps(hashes: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """A row of bits for each set, each saying whether an odd number of shingles falls on it.

    Shingles in both of two sets cancel out, so the maps differ in at most as many bits as the sets do in shingles.
    """
    maps, bits = np.zeros(count * _MAP_WORDS, dtype=np.uint64), tx.mix(hashes + np.uint64(2))
    np.bitwise_xor.at(maps, texts * _MAP_WORDS + (bits >> np.uint64(6)).astype(np.int64) % _MAP_WORDS, np.uint64(1) << (bits & np.uint64(63)))
    return maps.reshape(count, _MAP_WORDS)


_MAPS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("size", T.LongType()), T.StructField("map", T.BinaryType())])


def _map_texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in tx.sliced(batches):
        hashes, texts = shingle_sets(part.column("text"), size)
        maps = parity_maps(hashes, texts, part.num_rows)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.bincount(texts, minlength=part.num_rows)), pa.array([row.tobytes() for row in maps], pa.binary())], _MAPS.names
        )


def _close_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each cell's members that are apart and whose maps allow enough similarity; rows come sorted by cell."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        tables = [part for part in (rest, batch) if part is not None and part.num_rows]
        if not tables:
            continue
        rows = pa.Table.from_batches(tables).combine_chunks().to_batches()[0]
        keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
        if batch is not None:
            # The last cell may go on in the next batch.
            cuts.pop()
        rest = rows.slice(cuts[-1]) if batch is not None else None
        ids, parts, sizes, blocks = (rows.column(c).to_numpy() for c in ("doc_id", "part", "size", "block"))
        maps = np.frombuffer(b"".join(rows.column("map").to_pylist()), np.uint64).reshape(-1, _MAP_WORDS)
        found = [np.zeros((2, 0), np.int64)]
        for start, end in zip(cuts, cuts[1:]):
            left = start + np.flatnonzero(blocks[start:end] == keys[1, start])
            right = start + np.flatnonzero(blocks[start:end] == keys[2, start])
            differ = np.zeros((len(left), len(right)), dtype=np.int32)
            for word in range(_MAP_WORDS):
                differ += np.bitwise_count(maps[left, word][:, None] ^ maps[right, word])
            both = sizes[left][:, None] + sizes[right]
            # Of two sets with n shingles together and d not shared, the similarity is (n - d) / (n + d).
            close = ((100 + percent) * differ <= (100 - percent) * both) & (parts[left][:, None] != parts[right])
            a, b = np.nonzero(close)
            found.append(np.stack([ids[left[a]], ids[right[b]]]))
        a, b = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _remaining(buckets: DataFrame, groups: DataFrame | None, bodies: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs that share a bucket, are still apart and may be similar enough.

    A bucket's members are dealt into blocks, and a cell compares two blocks, so no task holds a large bucket.
    """
    members = buckets.withColumn("part", F.col("doc_id")) if groups is None else buckets.join(groups, "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("part")
    )
    # The star of a bucket of two was its only pair.
    apart = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("part").alias("first"), F.max("part").alias("last"))
    apart = apart.where("n > 2 and first < last").select("bucket", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    members = checkpointed(members.join(apart, "bucket").withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")))
    maps = bodies.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(lambda batches: _map_texts(batches, size), _MAPS)
    cells = members.join(maps, "doc_id").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "part", "size", "map")
    cells = cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return cells.mapInArrow(lambda batches: _close_pairs(batches, percent), "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that chains of similar texts connect.

    Words are split at ASCII blanks, with A-Z lower-cased. Two documents are
    linked if at least ``similarity_percent`` of the union of their shingle
    sets is shared. One row per input row: doc_id, n_shingles, component_id
    (smallest doc_id in reach, itself included) and kept (whether the row is
    that document). Texts that are null or have no word have no shingle and
    are linked with nothing. Rows without doc_id are linked with nothing and
    kept, with a null component_id. Rows of equal doc_id are one document,
    linked as either of them is.

    A pair of the least similarity misses every bucket with a chance of about
    (1 - similarity ** rows_per_band) ** bands.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(texts.mapInArrow(lambda batches: _sketch(batches, shingle_words, bands, rows_per_band), _SKETCH))
    sets = sketches.where("doc_id is not null and n_shingles > 0")
    classes = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    exploded = classes.select(F.col("least").alias("doc_id"), F.explode("buckets").alias("bucket")).distinct()
    shared = exploded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = checkpointed(exploded.join(shared, "bucket"))
    # One text per candidate: rows of equal doc_id may hold several, of which the one with the set's size is taken.
    candidates = buckets.select("doc_id").distinct().join(classes.select(F.col("least").alias("doc_id"), "n_shingles"), "doc_id").dropDuplicates(["doc_id"])
    bodies = checkpointed(texts.join(candidates.hint("shuffle_hash"), "doc_id"))

    left = bodies.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"), F.col("n_shingles").alias("size_a"))
    right = bodies.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"), F.col("n_shingles").alias("size_b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return checkpointed(pairs.join(left, "a").join(right, "b").mapInArrow(
            lambda batches: _confirm(batches, shingle_words, similarity_percent), "a long, b long"
        ))

    links, groups = None, None
    for turn in range(_STAR_ROUNDS + 1):
        stars = turn < _STAR_ROUNDS
        found = confirmed(_proposals(buckets, groups) if stars else _remaining(buckets, groups, bodies, shingle_words, similarity_percent))
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
        # Earlier groups stand for the links that made them.
        ties = found if groups is None else found.unionByName(groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")))
        groups = checkpointed(connected_components(ties).join(degrees, "node").withColumnRenamed("node", "doc_id"))

    same = sets.join(classes.select("set_a", "set_b", "least"), ["set_a", "set_b"]).select("doc_id", "least")
    members = same if groups is None else same.join(groups, same["least"] == groups["doc_id"], "left").select(same["doc_id"], F.coalesce("component_id", "least").alias("least"))
    members = members.groupBy("doc_id").agg(F.min("least").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles").join(members, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id. Other columns stay as they are."""
    groups = near_duplicate_groups(docs, shingle_words, similarity_percent)
    gone = groups.where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"].cast("long") == gone["_gone"], "left_anti")
