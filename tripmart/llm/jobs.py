"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_leaks
from tripmart.llm.language import identify_language, learn_languages
from tripmart.llm.line_dedup import drop_shared_lines
from tripmart.llm.near_dups import near_duplicate_groups
from tripmart.llm.packing import pack
from tripmart.llm.personal_data import KINDS, find_personal_data
from tripmart.llm.quality_ranking import learn_quality, rank_quality
from tripmart.llm.repetition import judge_repetition
from tripmart.llm.toxicity import learn_toxicity, score_toxicity
from tripmart.llm.url_filter import Rule, filter_urls
from tripmart.llm.warc import archive_pages, read_index
from tripmart.session import checkpoint_dir, new_run_id

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Documents whose id falls into this fold of four never take part in learning.
HELD_OUT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, similarity_percent=85)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return judge_repetition(table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document, and the digest of its text without lines that an earlier document has."""
    kept = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048; the tokenizer folder defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, data_dir, "documents"), tokenizer)


def remainder(column: str, divisor: int = 4) -> Column:
    """A fixed assignment of ids to folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    predicted = identify_language(docs, learn_languages(docs.where(remainder("doc_id") != HELD_OUT)))
    return predicted.select("doc_id", (remainder("doc_id") == HELD_OUT).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = learn_toxicity(docs, table(spark, data_dir, "labels").where(remainder("doc_id") != HELD_OUT))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (remainder("doc_id") == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark texts, with the share of each text found."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder beside the checkpoints, and list what the archive holds."""
    path = f"{checkpoint_dir(spark)}/archive-{new_run_id()}"
    archive_pages(table(spark, data_dir, "pages"), path)
    return read_index(spark, path)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by ``URL_RULES`` and the models learned from them."""
    return filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold of five."""
    docs, held_out = table(spark, data_dir, "documents"), remainder("doc_id", 5) == 0
    model = learn_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = rank_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
