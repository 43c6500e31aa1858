"""Month-by-month ingest of delivered trip files that survives being stopped.

A ledger (an append-only Parquet folder) records every file whose rows are
fully landed.  Landed rows are partitioned by a per-file id, so redoing a
file replaces exactly its own partition (dynamic overwrite), and rows of an
interrupted write are never visible: Spark's commit protocol publishes a
job's files only when the job commits.  A restart skips recorded files and
redoes the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ingest import TRIP_FILE_PATTERN, file_headers, parse_trip_lines, read_lines, report_rejections

LEDGER_SCHEMA = "path string, data_rows bigint, landed_at timestamp"


class IngestStopped(RuntimeError):
    """The ingest was stopped on request (used to rehearse restarts)."""


def list_trip_files(spark: SparkSession, glob: str) -> list[str]:
    """Paths of delivered trip files (names only; contents are not read)."""
    names = spark.read.format("binaryFile").load(glob).select("path")
    return sorted(r.path for r in names.collect())


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The files recorded so far; none if nothing was ever recorded.  Any other failure is raised."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def relative_path(path: str, base_dir: str | None) -> str:
    """``path`` without the ``base_dir`` prefix (and without a ``file:`` scheme)."""
    p = path[len("file:"):] if path.startswith("file:") else path
    if base_dir:
        b = base_dir[len("file:"):] if base_dir.startswith("file:") else base_dir
        b = b.rstrip("/") + "/"
        if p.startswith(b):
            return p[len(b):]
    return p


def _month(path: str) -> int:
    import re

    m = re.search(TRIP_FILE_PATTERN, path)
    return int(m.group(2)) * 100 + int(m.group(3)) if m else 0


def resumable_ingest(
    spark: SparkSession,
    files: Sequence[str],
    landing_dir: str,
    ledger_dir: str,
    base_dir: str | None = None,
    stop_after_months: int | None = None,
    stop_before_record: bool = False,
) -> DataFrame:
    """Land unrecorded files month by month and record each month's files.

    ``stop_after_months`` stops (raising ``IngestStopped``) once that many
    months were processed in this call; with ``stop_before_record`` the last
    of them is landed but not recorded, as if the job died in between.
    """
    done = {r.path for r in read_ledger(spark, ledger_dir).select("path").collect()}
    months: dict[int, list[str]] = {}
    for f in files:
        months.setdefault(_month(f), []).append(f)
    processed = 0
    for month in sorted(months):
        todo = [f for f in months[month] if relative_path(f, base_dir) not in done]
        if not todo:
            continue
        lines = read_lines(spark, todo, base_dir)
        headers = file_headers(lines)
        rejected = {p for p, _ in report_rejections(headers)}
        accepted = [relative_path(f, base_dir) for f in todo if relative_path(f, base_dir) not in rejected]
        rows = parse_trip_lines(lines, headers).withColumn("file_id", F.substring(F.md5("path"), 1, 16))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_id")
            .parquet(landing_dir)
        )
        processed += 1
        if stop_after_months is not None and processed >= stop_after_months and stop_before_record:
            raise IngestStopped(f"stopped after landing month {month} before recording it")
        if not accepted:
            continue
        ids = [hashlib.md5(p.encode("utf-8")).hexdigest()[:16] for p in accepted]
        counted = (
            spark.read.schema(rows.schema).parquet(landing_dir)
            .where(F.col("file_id").isin(ids))
            .groupBy("path")
            .agg(F.count(F.lit(1)).cast("long").alias("data_rows"))
        )
        # A file with a header only has no landed row, but is recorded all the same.
        files_of_month = spark.createDataFrame([(p,) for p in accepted], "path string")
        landed = files_of_month.join(counted, "path", "left").select("path", F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"))
        landed.withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(ledger_dir)
        if stop_after_months is not None and processed >= stop_after_months:
            raise IngestStopped(f"stopped after month {month}")
    return read_ledger(spark, ledger_dir).select("path", "data_rows")
