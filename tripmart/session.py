"""Session settings the pipeline relies on."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tripmart.warehouse.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Trip times are zone-less wall-clock values; read and compare them in UTC.

    A session in a daylight-saving zone would shift or reject wall-clock times
    such as 2021-03-14 02:30, so every job pins the session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Only an unset value is filled in (as in local tests), with a folder under
    the warehouse root, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = os.path.join(warehouse_root(spark), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layer namespaces.

    ``spark.tripmart.warehouse.dir`` wins; otherwise the session's
    ``spark.sql.warehouse.dir``, which a cluster points at shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique token naming one run's output folders."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def as_of_text(as_of=None) -> str:
    """Normalise the run's reference time to ``yyyy-MM-dd HH:mm:ss`` text.

    The rules that reject future timestamps compare stored wall-clock values
    with this one value, fixed once per run (default: the run's start, UTC).
    """
    if as_of is None:
        as_of = datetime.now(timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def local_session(app: str = "tripmart", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
