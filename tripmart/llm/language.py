"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector by multiplying their vectors, rotated by position, and
the sum of all such vectors of a language's texts is its prototype. A text's
own sum is compared with the prototypes by cosine. As the dot product with a
sum is the sum of dot products, a table of each letter triple's products
with the prototypes stands for the vectors when texts are scored.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx

DIMENSIONS = 2048
_SYMBOLS = 64
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A symbol for every character: 0 for all but letters, 1 to 26 for a to z, the rest shared by other letters."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
    codes = np.where(letters, 27 + tx.mix(points.astype(np.uint64)) % np.uint64(_SYMBOLS - 27), 0).astype(np.int32)
    codes[97:123] = np.arange(1, 27)
    return codes


def letter_triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triples of neighbouring symbols with their text numbers, and the number of letters of each text.

    Any run of other characters counts as one blank between words.
    """
    data, offsets = tx.utf8(pc.utf8_lower(column))
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
    ends = tx.sums_before(tx.code_points(data))[offsets]
    codes, owner = _letter_codes()[points], np.repeat(np.arange(len(column)), np.diff(ends))
    letters = np.bincount(owner[codes > 0], minlength=len(column))
    use = np.ones(len(codes), dtype=bool)
    use[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[use], owner[use]
    triples = (codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:]
    inside = owner[:-2] == owner[2:]
    return triples[inside], owner[:-2][inside], letters


@lru_cache(maxsize=1)
def _bound_letters(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], dtype=np.float32), (_SYMBOLS, dimensions))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def bundle(triples: np.ndarray, counts: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum of the vectors of counted letter triples."""
    first, second, third = _bound_letters(dimensions)
    table = np.bincount(triples, weights=counts, minlength=_SYMBOLS**3).reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS).astype(np.float32)
    return np.einsum("ad,ad->d", first, np.stack([np.einsum("bd,bd->d", second, table[a] @ third) for a in range(_SYMBOLS)]))


def learn_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype vectors from all rows of ``docs`` (text, lang) whose lang isn't null.

    The executors count letter triples and sum up each language's vector; the
    driver gets one vector per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            triples, owner, _ = letter_triples(part.column("text"))
            lang = part.column("lang").dictionary_encode()
            keys, counts = np.unique(lang.indices.to_numpy()[owner].astype(np.int64) * _SYMBOLS**3 + triples, return_counts=True)
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(keys // _SYMBOLS**3)), pa.array(keys % _SYMBOLS**3), pa.array(counts)], ["lang", "triple", "n"])

    def prototype(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"][:1], "vector": [bundle(rows["triple"].to_numpy(), rows["n"].to_numpy(), dimensions).tolist()]})

    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "lang string, triple long, n long")
    summed = counted.groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    rows = summed.groupBy("lang").applyInPandas(prototype, "lang string, vector array<float>").collect()
    return {row["lang"]: np.array(row["vector"], dtype=np.float32) for row in sorted(rows)}


def _products(prototypes: dict[str, np.ndarray]) -> np.ndarray:
    """For each letter triple, its vector's dot product with every prototype of length 1."""
    dimensions = len(next(iter(prototypes.values())))
    first, second, third = _bound_letters(dimensions)
    out = np.empty((len(prototypes), _SYMBOLS, _SYMBOLS, _SYMBOLS), dtype=np.float32)
    for k, vector in enumerate(prototypes.values()):
        unit = vector / max(float(np.linalg.norm(vector)), 1e-9)
        for a in range(_SYMBOLS):
            out[k, a] = (second * (first[a] * unit)) @ third.T
    return out.reshape(len(prototypes), -1)


class LanguageScorer:
    """Compares texts with the prototypes of ``learn_languages``."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names = np.array([*prototypes, UNKNOWN], dtype=object)
        self.products = _products(prototypes) if prototypes else np.zeros((0, _SYMBOLS**3), np.float32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        triples, owner, letters = letter_triples(column)
        cosines = np.zeros((len(self.names), len(column)))
        for k, table in enumerate(self.products):
            cosines[k] = np.bincount(owner, weights=table[triples], minlength=len(column))
        best = np.full(len(column), len(self.names) - 1)
        if len(self.products):
            best = np.where(letters > 0, cosines[:-1].argmax(axis=0), best)
        squares = np.maximum(cosines, 0) ** 2
        share = squares[best, np.arange(len(column))] / np.maximum(squares.sum(axis=0), 1e-12)
        return self.names[best], np.minimum(share, 1.0)


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text): columns doc_id, lang_pred, score.

    ``score`` is the best language's share of all squared cosines, so that
    the length of the text's own vector cancels out. A text that is null or
    has no letter is ``und`` with score 0, as are all without prototypes. One
    row per input row, in place; further columns are ignored.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(LanguageScorer(prototypes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            names, shares = scorer.value(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(shares)], ["doc_id", "lang_pred", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def keep_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], accepted: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` in an accepted language (default: any with a prototype), with no shuffle and all columns."""
    scorer, wanted = docs.sparkSession.sparkContext.broadcast(LanguageScorer(prototypes)), set(prototypes if accepted is None else accepted)

    @F.pandas_udf(T.BooleanType())
    def fits(text: pd.Series) -> pd.Series:
        parts = tx.sliced([pa.RecordBatch.from_arrays([pa.array(text, pa.string())], ["text"])])
        return pd.Series([name in wanted for part in parts for name in scorer.value(part.column("text"))[0]], dtype=bool)

    return docs.where(fits("text"))
