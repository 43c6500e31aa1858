"""The stages from documents to sequences, and the jobs over a folder of tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"


def prose(rng: random.Random, count: int = 60) -> str:
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(count)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents 0 to 29 are clean, 30 to 34 each have one thing that a stage takes out."""
    rng, path = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(rng) for _ in range(30)]
    passage = prose(rng)
    shared = "A line that two documents share."
    texts[0] += "\n" + shared
    texts += [texts[3].replace(" ", "  "), f"{prose(rng, 5)} {passage}", "123 !", None, f"{prose(rng)}\n{shared}"]
    rows = [(k, text, "en", "s", len(text or ""), "own") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, int(k % 2), int(k % 3 == 0)) for k in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_out_its_own(spark, folder):
    docs, gone = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {row["doc_id"]: row["text"] for row in docs.collect()}
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        after = {row["doc_id"]: row["text"] for row in kept.collect()}
        assert {row["n_lines"] for row in kept.collect()} == {"own"}
        gone[name] = before.keys() - after.keys()
        changed = {k for k in after if after[k] != before[k]}
        assert changed == ({34} if name == "line_dedup" else set())
        docs = kept
    assert gone == {"language": {32, 33}, "line_dedup": set(), "near_dedup": {30}, "decontamination": {31}}
    assert docs.where("doc_id = 34").first()["n_chars"] == len(docs.where("doc_id = 34").first()["text"])


def test_run_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {row["doc_id"] for row in pieces.collect()} == {*range(30), 34}
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert all(row["n"] == row["all"] for row in totals)


def test_jobs_keep_a_fold_out_and_digest_whole_texts(spark, folder):
    for job, parts, fold in ((jobs.document_toxicity, 4, 2), (jobs.document_quality, 5, 0)):
        rows = job(spark, folder).collect()
        assert len(rows) == 35
        for row in rows:
            assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % parts == fold)
            assert row["predicted"] == int(row["score"] >= 0.3)
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    texts[34] = texts[34].split("\n")[0]
    lines = jobs.shared_lines(spark, folder).collect()
    assert {row["doc_id"]: row["kept_sha256"] for row in lines} == {k: hashlib.sha256(text.encode()).hexdigest() for k, text in texts.items()}
