"""Periodic runs against a scan of every lag. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tripmart.llm.periodic import collapse_periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_every_lag(words: list[str], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            shorter = any(run[lag:] == run[:-lag] for lag in range(1, period))
            if length >= max(min_words, min_repeats * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randint(0, 5)):
        if rng.random() < 0.5:
            unit = [rng.choice("abcdé"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 30))]
            words += (unit * 30)[: rng.randint(1, 150)]
        else:
            words += [str(rng.randint(0, rng.choice([3, 60]))) for _ in range(rng.randint(0, 60))]
    return rng.choice(["", " \n"]) + "".join(word + rng.choice([" ", "\n", "\t  "]) for word in words)


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (10, 4)])
def test_runs_equal_those_of_every_lag(spark, min_words, min_repeats):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(80)] + [None, "", " ", "one", "a " * 23, "a " * 24, "a b c d e f g h " * 3, "x" * 300_000]
    rows = [(k, text, 1, "clash") for k, text in enumerate(texts)] + [(0, texts[0], 2, None), (None, "a " * 30, 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(4)
    got = {(row["doc_id"], row["text"], tuple(map(tuple, row["runs"]))) for row in collapse_periodic_runs(docs, min_words, min_repeats).collect()}
    expected = set()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = runs_by_every_lag(words, min_words, min_repeats)
        said = {word for start, length, period in runs for word in range(start + period, start + length)}
        expected.add((doc_id, " ".join(word for k, word in enumerate(words) if k not in said), tuple(runs)))
    assert got == expected


def test_long_repetitive_text_and_empty_table(spark):
    unit = " ".join(f"w{k % 701}" for k in range(20_000))
    row = collapse_periodic_runs(spark.createDataFrame([(1, " ".join([unit] * 5))], "doc_id long, text string")).first()
    assert all(run["period"] in (701, 20_000) for run in row["runs"]) and {run["period"] for run in row["runs"]} == {701, 20_000}
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string"), min_repeats=2)
