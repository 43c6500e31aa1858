"""From raw documents to packed training sequences, in stages.

Every stage takes (spark, docs, data_dir) and returns what it keeps of
``docs``, with the columns of the documents table; the last returns the
places of all tokens. Repeated rows are treated alike up to the near-duplicate
stage, and an empty table passes through. ``run`` writes each stage's result before the next one
starts, so a lost executor or a stop costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import drop_leaks
from tripmart.llm.language import keep_languages, learn_languages
from tripmart.llm.line_dedup import drop_shared_lines
from tripmart.llm.near_dups import drop_near_duplicates
from tripmart.llm.packing import pack
from tripmart.session import checkpoint_dir, new_run_id


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts too; the rest is in one of the languages that ``docs`` itself teaches."""
    return keep_languages(docs, learn_languages(docs))


def first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that an earlier document has; every row stays, a null text as an empty one, with ``n_chars`` counted anew."""
    aside = {column: f"own {column}" for column in ("n_lines", "n_dropped") if column in docs.columns}
    kept = drop_shared_lines(docs.withColumnsRenamed(aside)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({name: column for column, name in aside.items()}).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words, and rows without doc_id, all stay."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text; null texts and null benchmark items match nothing."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences, with the tokenizer in the folder TOKENIZER_DIR; a null text has an end token only."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("line_dedup", first_lines),
    ("near_dedup", distinct_documents),
    ("decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; results go to a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{new_run_id()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
