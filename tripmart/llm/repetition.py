"""Quality rules on repetition: how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx

#: Largest accepted share of a text's characters inside repeated runs of so many words. Long runs repeat
#: less often by chance, and lie inside repeated shorter ones, so only a stricter limit adds anything.
RUN_SHARES = {5: 0.30, 8: 0.20, 10: 0.10}
#: The same for whole repeated lines.
LINE_SHARE = 0.30

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), dtype=bool)
    flags[order[1:]] = same
    flags[order[:-1]] |= same
    return flags


def _covered_words(words: np.ndarray, owner: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Words inside runs of ``size`` words that occur twice or more in their text."""
    starts = np.flatnonzero(tx.within(first, size))
    runs = tx.per_text(tx.window_hashes(words, size)[starts], owner[starts])
    starts = starts[_repeated(runs)]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def measures(column: pa.Array, run_words: Iterable[int], base_run: int) -> dict[str, np.ndarray]:
    """The measures of each text in a string column."""
    data, offsets = tx.utf8(column)
    starts, ends, first = tx.word_spans(data, offsets)
    words, owner, count = tx.span_hashes(data, starts, ends), tx.owners(first), len(offsets) - 1
    points = tx.sums_before(tx.code_points(data) & ~tx.BLANK[data])
    symbols = tx.sums_before(_SYMBOLS[data])
    sizes = points[ends] - points[starts]

    line_start, line_end, first_line = tx.line_spans(data, offsets)
    line_owner, line_size = tx.owners(first_line), points[line_end] - points[line_start]
    full = np.flatnonzero(line_size)
    keys = tx.per_text(tx.span_hashes(data, line_start[full], line_end[full]), line_owner[full])
    earliest = np.zeros(len(full), dtype=bool)
    earliest[np.unique(keys, return_index=True)[1]] = True
    again = full[~earliest]

    out = {
        "n_words": np.diff(first),
        "word_chars": np.diff(points[offsets]),
        "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=count),
        "dup_line_chars": np.bincount(line_owner[again], weights=line_size[again], minlength=count).astype(np.int64),
    }
    for size in sorted({*run_words, base_run}):
        covered = _covered_words(words, owner, first, size)
        if size == base_run:
            out["n_repeat_words"] = np.diff(tx.sums_before(covered)[first])
        if size in run_words:
            out[f"run_{size}_chars"] = np.diff(tx.sums_before(covered * sizes)[first])
    return out


def judge_repetition(
    docs: DataFrame,
    run_shares: Mapping[int, float] = RUN_SHARES,
    line_share: float = LINE_SHARE,
    base_run: int = 8,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Measure every text of ``docs`` (doc_id, text) and decide whether to keep it.

    One row per input row, in place and without a shuffle. ``base_failed``
    marks texts of fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of their words in runs of ``base_run`` words that
    occur twice. ``kept`` also needs the share of characters inside repeated
    runs (``run_shares``, by run length) and repeated lines to stay within
    their limits. A null text counts as empty and fails; a null doc_id stays
    null; repeated rows are judged alike; further columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
    counts += [f"run_{size}_chars" for size in run_shares]
    sizes = list(run_shares)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.sliced(batches):
            found = measures(part.column("text"), sizes, base_run)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in counts)], ["doc_id", *counts])

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in counts)])
    measured = docs.select("doc_id", "text").mapInArrow(measure, schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    within = F.col("dup_line_chars") <= line_share * F.col("word_chars")
    for size, share in run_shares.items():
        within &= F.col(f"run_{size}_chars") <= share * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)
