"""Quality ranking: held-out order, threshold and odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tripmart.llm import quality_ranking
from tripmart.llm.quality_ranking import fit, learn_quality, rank_quality, text_features

SCHEMA = "doc_id long, text string, score string, good int"


def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(word for word in words for _ in range(4))])


def test_ranks_held_out_texts_and_marks_a_quantile(spark):
    rng = random.Random(3)
    rows = [(k, made_up(rng, k % 4 > 0), "s", 1) for k in range(400)]
    odd = [(1000, None, None, None), (1001, "", "s", 1), (1002, "ß" * 200_000, "s", 1), (None, "no id", "s", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(5, None), (None, 1), (9999, 1)], "doc_id long, quality int")
    got = rank_quality(docs, learn_quality(docs, labels), threshold=0.3).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= row["score"] <= 1 for row in got)
    held_out = {row["doc_id"]: row["score"] for row in got if row["doc_id"] is not None and 200 <= row["doc_id"] < 400}
    assert sum((score >= 0.3) == (k % 4 > 0) for k, score in held_out.items()) >= 196
    by_id = {}
    for row in got:
        assert by_id.setdefault(row["doc_id"], row["score"]) == row["score"]
    assert by_id[1000] == by_id[1001]


def test_without_preferences_all_texts_are_equal(spark):
    docs = spark.createDataFrame([(1, "One text.", "s", 1), (2, "| | |", "s", 1)], SCHEMA)
    for labels in ([], [(1, 1), (2, 1)]):
        model = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {round(row["score"], 9) for row in rank_quality(docs, model).collect()} == {0.5}
    assert rank_quality(docs.limit(0), model).collect() == []


def test_weights_minimise_the_pairwise_loss():
    """At the optimum the loss has no slope, measured by small steps in every direction."""
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 4))
    good = features[:, 0] + rng.normal(size=60) > 0
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    model = fit(features, good, rivals=2000, decay=1e-3)
    scaled = np.clip((features - model.middle) / model.spread, -10, 10)

    def loss(weights):
        difference = (scaled[better][:, None] - scaled[worse][None]).reshape(-1, 4) @ weights
        return np.log1p(np.exp(-difference)).mean() + 0.5e-3 * (weights**2).sum()

    slopes = [(loss(model.weights + step) - loss(model.weights - step)) / 2e-4 for step in np.eye(4) * 1e-4]
    assert np.abs(slopes).max() < 0.01
    assert (model.strengths(features) >= model.mark).sum() == good.sum()


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["A a a b.\nA a a b.", "", None, "É|É 12", "x"]
    together = text_features(pa.array(texts))
    for text, row in zip(texts, together):
        assert np.array_equal(text_features(pa.array([text], pa.string()))[0], row)


def test_all_labelled_texts_are_learned_from_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(k, made_up(rng, k % 2 > 0), "s", 1) for k in range(600)]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k, k % 2) for k in range(600)], "doc_id long, quality int")
    features = text_features(pa.array([row[1] for row in rows])).astype("<f4").astype(float)
    for block in (20_000, 150):
        monkeypatch.setattr(quality_ranking, "BLOCK", block)
        model = learn_quality(docs, labels)
        assert np.allclose(model.middle, features.mean(axis=0)) and np.allclose(model.spread, features.std(axis=0) + 1e-3, atol=1e-4)
        assert (model.strengths(features) >= model.mark).sum() == 300
