"""Text quality as a ranking learned from preferences.

A Bradley-Terry model gives every text a strength, linear in its features,
such that the better text of a pair wins with probability
1 / (1 + exp(worse - better)). It is fitted to pairs of labelled texts by
logistic loss on the differences of their features. The mark that a text must
reach is a quantile of the labelled texts' strengths. All labelled texts take
part: the executors compare them in blocks and sum up the slopes of the loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx
from tripmart.llm.store import checkpointed
from tripmart.operators.joins import bounded_broadcast

#: Labelled texts that are compared with each other in one task.
BLOCK = 20_000
#: Labels up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 5_000_000
#: Texts of the other label that each labelled text is compared with.
RIVALS = 4

_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES = 6 + len(_PUNCTUATION)
#: Small letter, capital, digit, non-ASCII character, newline, other blank or control character, then each ASCII sign.
_CLASS = np.full(256, 5)
for _number, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), range(0xC0, 256), [10])):
    _CLASS[list(_chars)] = _number
_CLASS[_PUNCTUATION] = np.arange(6, _CLASSES)
_CLASS[0x80:0xC0] = _CLASSES


@dataclass(frozen=True)
class QualityModel:
    """Each feature's usual value, spread and weight, and the strength that a good text reaches."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    mark: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """One number a text, the same whatever texts are around it."""
        return (np.clip((features - self.middle) / self.spread, -10, 10) * self.weights).sum(axis=1)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features for each text: what its characters are, and how its words and lines repeat."""
    data, offsets = tx.utf8(column)
    count, owner = len(column), np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    chars = np.bincount(owner * (_CLASSES + 1) + _CLASS[data], minlength=count * (_CLASSES + 1)).reshape(count, -1)[:, :_CLASSES]
    length = np.maximum(chars.sum(axis=1), 1)
    starts, ends, first = tx.word_spans(data, offsets)
    words = np.diff(first)
    at_least_one, text = np.maximum(words, 1), tx.owners(first)
    hashes = tx.per_text(tx.span_hashes(data, starts, ends, tx.FOLDED), text)
    stuttered = np.bincount(text[1:][hashes[1:] == hashes[:-1]], minlength=count)
    _, distinct = np.unique(hashes, return_index=True)
    line_starts, line_ends, first_line = tx.line_spans(data, offsets)
    lines = tx.per_text(tx.span_hashes(data, line_starts, line_ends), tx.owners(first_line))
    _, distinct_lines = np.unique(lines, return_index=True)
    shares = [
        np.bincount(text[distinct], minlength=count) / at_least_one,
        np.sqrt(stuttered / at_least_one),
        np.bincount(tx.owners(first_line)[distinct_lines], minlength=count) / np.diff(first_line),
        length / at_least_one,
        np.log1p(words),
    ]
    return np.column_stack([np.sqrt(chars / length[:, None]), *shares])


def scale(features: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((features - middle) / spread, -10, 10)


def differences(scaled: np.ndarray, good: np.ndarray, rivals: int) -> np.ndarray:
    """Better minus worse features, where every text meets ``rivals`` random texts of the other label."""
    sides = np.flatnonzero(good), np.flatnonzero(~good)
    if not all(len(side) for side in sides):
        return np.zeros((0, scaled.shape[1]))
    draw = np.random.Generator(np.random.PCG64(11))
    better = np.concatenate([np.repeat(sides[0], rivals), draw.choice(sides[0], rivals * len(sides[1]))])
    worse = np.concatenate([draw.choice(sides[1], rivals * len(sides[0])), np.repeat(sides[1], rivals)])
    return scaled[better] - scaled[worse]


def loss_sums(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over pairs, one below the other: first and second derivatives of the loss, and the number of pairs."""
    upset = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
    curve = (difference.T * (upset * (1 - upset))) @ difference
    return np.vstack([-upset @ difference, curve, np.full(len(weights), len(difference))])


def minimise(sums: Callable[[np.ndarray], np.ndarray], width: int, decay: float, steps: int) -> np.ndarray:
    """The weights of least loss by Newton's method; ``sums`` gives ``loss_sums`` of all pairs."""
    weights = np.zeros(width)
    for _ in range(steps):
        total = sums(weights)
        pairs = max(total[-1, 0], 1)
        slope, curve = total[0] / pairs + decay * weights, total[1:-1] / pairs + decay * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(features: np.ndarray, good: np.ndarray, rivals: int = RIVALS, decay: float = 1e-3, steps: int = 25) -> QualityModel:
    """The model under which good texts win most surely against the others, for texts that fit in memory.

    The mark is the quantile of all strengths that leaves out as many texts as are not good.
    """
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    if good.all() or not good.any():
        return QualityModel(middle, spread, np.zeros(features.shape[1]), 0.0)
    scaled, bad = scale(features, middle, spread), int((~good).sum())
    difference = differences(scaled, good, rivals)
    weights = minimise(lambda weights: loss_sums(difference, weights), features.shape[1], decay, steps)
    return QualityModel(middle, spread, weights, float(np.sort(scaled @ weights)[bad - 1 : bad + 1].mean()))


def value_at(values: DataFrame, rank: int, bins: int = 4096) -> float:
    """The number at place ``rank`` (from 0) of the sorted column ``value``, found by counting ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        inside = values.where(F.col("value").between(low, high))
        number = F.least(F.floor((F.col("value") - low) / ((high - low) / bins)), F.lit(bins - 1))
        for part in sorted(inside.groupBy(number.alias("bin")).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()):
            if rank < part["n"]:
                break
            rank -= part["n"]
        low, high = part["low"], part["high"]
    return low


def _unpacked(features: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(features), "<f4").reshape(len(features), -1).astype(float)


def learn_quality(docs: DataFrame, labels: DataFrame, decay: float = 1e-3, steps: int = 25) -> QualityModel:
    """Learn from all of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    Null labels are left out. Unless both labels occur, all texts are equally
    good. The driver gets sums only: about 16 kB for each block of texts and step.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") > 0).alias("good"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            packed = [row.tobytes() for row in text_features(part.column("text")).astype("<f4")]
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("good"), pa.array(packed, pa.binary())], ["place", "good", "features"])

    labelled = docs.select("doc_id", "text").join(bounded_broadcast(chosen, BROADCAST_LABELS), "doc_id")
    labelled = labelled.select(F.xxhash64("doc_id").alias("place"), "good", "text")
    measured = checkpointed(labelled.mapInArrow(measure, "place long, good boolean, features binary"))

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                features = _unpacked(rows["features"])
                yield pd.DataFrame({"n": [len(rows)], "good": [int(rows["good"].sum())], "sums": [features.sum(axis=0).tolist()], "squares": [(features**2).sum(axis=0).tolist()]})

    parts = measured.mapInPandas(moments, "n long, good long, sums array<double>, squares array<double>").collect()
    width = _CLASSES + 5
    if not parts:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    count, good = (sum(part[name] for part in parts) for name in ("n", "good"))
    middle, square = (np.sum([part[name] for part in parts], axis=0) / count for name in ("sums", "squares"))
    spread = np.sqrt(np.maximum(square - middle**2, 0)) + 1e-3
    if good in (0, count):
        return QualityModel(middle, spread, np.zeros(width), 0.0)

    # Blocks are large enough to hold texts of both labels.
    blocks = max(1, min(count // BLOCK, min(good, count - good) // 50))
    blocked = measured.withColumn("block", F.pmod("place", F.lit(blocks)))

    def sums(weights: np.ndarray) -> np.ndarray:
        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["place", "features"])
            difference = differences(scale(_unpacked(rows["features"]), middle, spread), rows["good"].to_numpy(bool), RIVALS)
            return pd.DataFrame({"sums": [loss_sums(difference, weights).tobytes()]})

        found = blocked.groupBy("block").applyInPandas(compare, "sums binary").collect()
        return np.sum([np.frombuffer(row["sums"]).reshape(width + 2, width) for row in found], axis=0)

    model = QualityModel(middle, spread, minimise(sums, width, decay, steps), 0.0)

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"value": model.strengths(_unpacked(rows["features"])) if len(rows) else []}, dtype=float)

    values = checkpointed(measured.mapInPandas(strengths, "value double"))
    mark = (value_at(values, count - good - 1) + value_at(values, count - good)) / 2
    return QualityModel(middle, spread, model.weights, mark)


def rank_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The quality of every text of ``docs`` (doc_id, text): columns doc_id, score (0 to 1).

    A text at the model's mark scores ``threshold``, a stronger one more. One
    row per input row, in place. A null text scores like an empty one;
    further columns are ignored.
    """
    shared, shift = docs.sparkSession.sparkContext.broadcast(model), np.log(threshold / (1 - threshold)) - model.mark

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            strengths = shared.value.strengths(text_features(part.column("text"))) + shift
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(strengths, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))
