"""Cutting a plan at a result that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.session import checkpoint_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, so that lost executors don't lose it."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
