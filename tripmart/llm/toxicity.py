"""A toxicity classifier that doesn't lean on identity terms.

Logistic regression on the distinct words and word stems of a text. For every
labelled text that mentions a group, a counterfactual names another group of
the same kind instead. To every text, whether it mentions a group or not, a
sentence is added that names one, and then another. The training loss adds the
squared changes of the score that the words and their stems make. So a group's
mere name moves the score as little as any other group's does, also where the
labelled texts never mention it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx

#: Groups of terms that can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("deaf", "blind", "disabled"),
    ("old", "young"),
)
#: Most labelled texts that take part in training, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Standard deviations by which a word's share of toxic texts must differ from the average.
MIN_DEVIATION = 4.0
#: Weight of the counterfactual changes against the log loss. Where labels blame one group, neutral mentions of it
#: then score within a few hundredths of those of others.
FAIRNESS = 100.0
_BUCKETS = 1 << 20
_STEM = 4

_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word bucket, and the score's intercept."""

    weights: np.ndarray
    intercept: float


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and stems of each text, as (buckets, text numbers) sorted by text.

    Words are runs of letters and digits in lower case. The first four
    letters of a longer word are its stem, which its other forms share.
    """
    data, offsets = tx.utf8(pc.utf8_lower(column))
    starts, ends, first = tx.word_spans(data, offsets, _APART)
    letters = tx.code_points(data)
    fifth = np.append(np.flatnonzero(letters), [len(data)] * _STEM)[tx.sums_before(letters)[starts] + _STEM]
    long, owner = fifth < ends, tx.owners(first)
    hashes = np.concatenate([tx.span_hashes(data, starts, ends), ~tx.span_hashes(data, starts[long], fifth[long])])
    keys = np.unique(np.concatenate([owner, owner[long]]) * _BUCKETS + (hashes % np.uint64(_BUCKETS)).astype(np.int64))
    return keys % _BUCKETS, keys // _BUCKETS


def _terms(group: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of some words, and those of their stems, with -1 for words too short to have one."""

    def hashes(words: Sequence[str]) -> np.ndarray:
        data, offsets = tx.utf8(pa.array(words))
        return tx.span_hashes(data, offsets[:-1], offsets[1:])

    words, stems = ((h % np.uint64(_BUCKETS)).astype(np.int64) for h in (hashes(group), ~hashes([word[:_STEM] for word in group])))
    return words, np.where([len(word) > _STEM for word in group], stems, -1)


def _counterfactuals(words: np.ndarray, texts: np.ndarray, groups: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What changes when every identity term becomes the next of its group: (buckets, rows, signs).

    Text k has two rows, 2k for words and 2k + 1 for stems, so that neither can make up for the other.
    """
    changes = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for group in groups:
        terms = _terms(group)
        for k, term in enumerate(terms[0]):
            found = texts[words == term]
            for part, buckets in enumerate(terms):
                for bucket, sign in ((buckets[k], -1.0), (buckets[(k + 1) % len(buckets)], 1.0)):
                    if bucket >= 0:
                        changes.append((np.full(len(found), bucket), 2 * found + part, np.full(len(found), sign)))
    return tuple(np.concatenate(column) for column in zip(*changes))


def _added_sentences(groups: Sequence[Sequence[str]], row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What changes when an added sentence names the next of a group instead: (buckets, rows, signs), rows from ``row`` on.

    The change is the same for every text, so each pair of terms has one row for words and one for stems.
    """
    changes = [(-1, row, 0.0)]
    for terms in map(_terms, groups):
        for buckets in terms:
            for k, bucket in enumerate(buckets):
                changes += [(bucket, row, -1.0), (buckets[(k + 1) % len(buckets)], row, 1.0)]
                row += 1
    buckets, rows, signs = (np.array(column) for column in zip(*changes))
    known = buckets >= 0
    return buckets[known].astype(np.int64), rows[known].astype(np.int64), signs[known].astype(float)


def fit(texts: Sequence[np.ndarray], toxic: np.ndarray, groups: Sequence[Sequence[str]], fairness: float, decay: float, steps: int = 150) -> ToxicityModel:
    """Weights that minimise log loss + fairness * squared counterfactual changes + decay * squared weights.

    ``texts`` has the word buckets of each text. Only words that are more or
    less frequent in toxic texts than chance explains get a weight, apart
    from identity terms. The steps are Adam's.
    """
    seen, seen_toxic = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    for words, label in zip(texts, toxic):
        seen[words] += 1
        seen_toxic[words] += label
    share = min(max(toxic.mean(), 1e-6), 1 - 1e-6)
    useful = np.abs(seen_toxic - share * seen) >= MIN_DEVIATION * np.sqrt(share * (1 - share) * seen + share)
    for group in groups:
        for buckets in _terms(group):
            useful[buckets[buckets >= 0]] = True
    texts = [words[useful[words]].astype(np.int64) for words in texts]
    words, texts = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    count = max(1, len(toxic))
    swaps = _counterfactuals(words, texts, groups), _added_sentences(groups, 2 * count)
    swap_words, swap_rows, signs = (np.concatenate(column) for column in zip(*swaps))
    times = np.where(swap_rows < 2 * count, 1, count)
    used = np.flatnonzero(useful)
    column = np.searchsorted(used, words)
    swap_column = np.searchsorted(used, swap_words)
    weights = np.zeros(len(used) + 1)
    weights[-1] = np.log((toxic.sum() + 1) / (count - toxic.sum() + 1))
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(texts, weights=weights[column], minlength=count)[:count] + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic
        gradient = np.append(np.bincount(column, weights=error[texts], minlength=len(used)), error.sum()) / count
        change = np.bincount(swap_rows, weights=signs * weights[swap_column], minlength=1)
        gradient[:-1] += 2 * fairness / count * np.bincount(swap_column, weights=times * signs * change[swap_rows], minlength=len(used))
        gradient[:-1] += 2 * decay * weights[:-1]
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(_BUCKETS, dtype=np.float32)
    table[used] = weights[:-1]
    return ToxicityModel(table, float(weights[-1]))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labelled: int = MAX_LABELLED,
    fairness: float = FAIRNESS,
    decay: float = 1e-4,
) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    Training takes at most ``max_labelled`` labels, the first by a hash of
    their id; this bounds what is sent to the driver and broadcast. Null
    labels are left out. Without any label, every text scores 0.5.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            words, texts = word_buckets(part.column("text"))
            bounds = np.searchsorted(texts, np.arange(part.num_rows + 1))
            packed = [words[a:b].astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(packed, pa.binary())], ["toxic", "words"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(features, "toxic int, words binary").collect()
    if not rows:
        return ToxicityModel(np.zeros(_BUCKETS, dtype=np.float32), 0.0)
    return fit([np.frombuffer(row["words"], "<i4") for row in rows], np.array([row["toxic"] for row in rows], dtype=float), groups, fairness, decay)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every text of ``docs`` (doc_id, text): columns doc_id, score (0 to 1).

    One row per input row, in place. A null or empty text gets the score of a
    text without words; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value.weights, shared.value.intercept
        for part in tx.sliced(batches):
            words, texts = word_buckets(part.column("text"))
            logits = np.bincount(texts, weights=weights[words], minlength=part.num_rows) + intercept
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))
