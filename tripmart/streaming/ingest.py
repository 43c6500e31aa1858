"""Continuous ingest of delivered trip files as they arrive in a folder.

The file stream hands each micro-batch of new files to the batch parser
(exact line numbers, header-bound columns, typed values).  Rows land in a
Parquet folder partitioned by a per-file id, and each batch overwrites only
the partitions of its own files, so a batch replayed after a restart lands
the same rows again and never twice.  The stream's checkpoint records which
files were taken, so a file arriving again under the same path is not
read a second time.  A micro-batch takes files up to a total size: each has
fixed costs, so a backlog of many small files is caught up in few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.ingest import file_headers, number_lines, parse_trip_lines, report_rejections

OVERWRITE_MODE = "partitionOverwriteMode"
# Files may be delivered long after they were last written, so none is too old to be read.
MAX_FILE_AGE = "36500d"
# Size of the delivered files that one micro-batch takes (at least one file).
BYTES_PER_BATCH = 1 << 30


def file_id(path_col) -> F.Column:
    return F.substring(F.md5(path_col), 1, 16)


class TripFileStream:
    """Land typed rows of delivered trip files from a watched folder."""

    def __init__(self, spark: SparkSession, landing_dir: str, base_dir: str | None = None):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")
        self.base_dir = base_dir

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, self.base_dir)
        headers = file_headers(lines)
        report_rejections(headers)
        rows = parse_trip_lines(lines, headers).withColumn("file_id", file_id(F.col("path")))
        (
            rows.write.mode("overwrite")
            .option(OVERWRITE_MODE, "dynamic")
            .partitionBy("file_id")
            .parquet(self.landing_dir)
        )

    def start(self, glob: str, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
        source = (
            self.spark.readStream.format("text")
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .option("lineSep", "\n")
            .load(glob)
            .select(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                "value",
            )
        )
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def landed(self) -> DataFrame:
        """Every landed row (the per-file partition column removed)."""
        return self.spark.read.parquet(self.landing_dir).drop("file_id")
