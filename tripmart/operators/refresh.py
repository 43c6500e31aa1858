"""Refresh strategies for stored, month-partitioned tables.

* ``truncate_reload``: the table is replaced by the new rows (a fresh
  version swapped in, so no old row survives and readers never see a half
  load).
* ``replace_range``: the new rows take the place of the partitions inside an
  inclusive range; partitions outside the range are untouched.
* ``merge_by_key``: rows of the source replace target rows with the same key;
  only the partitions the source touches are rewritten.

Missing targets are created from the source in every case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.layers import Layers, rebalanced
from ..session import checkpoint_dir


class RefreshError(ValueError):
    """The refresh request is invalid (unknown or repeated keys)."""


def truncate_reload(layers: Layers, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()):
    return layers.publish_table(df, layer, name, partition_by)


def stored_partitions(layers: Layers, layer: str, name: str, column: str) -> list[int]:
    """Values of ``column`` that have a partition (a short list: one per month)."""
    rows = layers.spark.sql(f"SHOW PARTITIONS {layers.stored(layer, name)}").collect()
    out = []
    for r in rows:
        for part in r[0].split("/"):
            k, _, v = part.partition("=")
            if k == column and v != "__HIVE_DEFAULT_PARTITION__":
                out.append(int(v))
    return out


def delete_partitions(layers: Layers, layer: str, name: str, column: str, values: Sequence[int]) -> None:
    """Empty each partition (Spark removes its files) and drop it from the catalog."""
    fq = layers.stored(layer, name)
    table = layers.spark.table(fq)
    data_schema = T.StructType([f for f in table.schema.fields if f.name != column])
    layers.spark.createDataFrame([], data_schema).createOrReplaceTempView("_tripmart_no_rows")
    for v in values:
        layers.spark.sql(f"INSERT OVERWRITE TABLE {fq} PARTITION (`{column}` = {v}) SELECT * FROM _tripmart_no_rows")
        layers.spark.sql(f"ALTER TABLE {fq} DROP IF EXISTS PARTITION (`{column}` = {v})")
    layers.spark.catalog.dropTempView("_tripmart_no_rows")


OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"


def _insert(layers: Layers, df: DataFrame, layer: str, name: str, overwrite: bool, grouped: bool = False) -> None:
    """Insert ``df`` into ``layer.name``; an overwrite replaces only the partitions ``df`` has rows for.

    ``insertInto`` ignores writer options, so the mode is set in the session
    for the length of this one write.
    """
    fq = layers.stored(layer, name)
    cols = layers.spark.table(fq).columns
    conf = layers.spark.conf
    before = conf.get(OVERWRITE_MODE_CONF, None)
    conf.set(OVERWRITE_MODE_CONF, "dynamic")
    try:
        parts = [] if grouped else partition_columns(layers, layer, name)
        rows = rebalanced(df.select(*cols), parts) if parts else df.select(*cols)
        rows.write.insertInto(fq.replace("`", ""), overwrite=overwrite)
    finally:
        if before is None:
            conf.unset(OVERWRITE_MODE_CONF)
        else:
            conf.set(OVERWRITE_MODE_CONF, before)
    layers.spark.catalog.refreshTable(fq)


def append_rows(layers: Layers, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> None:
    """Add ``df`` to ``layer.name``, creating it if it is missing; stored files stay as they are."""
    if layers.exists(layer, name):
        _insert(layers, df, layer, name, overwrite=False)
    else:
        layers.publish_table(df, layer, name, partition_by)


def replace_partitions(
    layers: Layers, df: DataFrame, layer: str, name: str, column: str, values: Sequence[int], grouped: bool = False
) -> None:
    """Make ``df`` the rows of the partitions ``values`` of a stored table; those it has no rows for are dropped.

    ``df`` may read the table: it is computed before anything changes, so a
    failure in it leaves the table as it was. With ``grouped``, it follows from
    checkpointed rows that come partition by partition, and is written as it comes.
    """
    if not grouped:
        checkpoint_dir(layers.spark)
        df = df.checkpoint()
    renewed = {row[0] for row in df.select(column).distinct().collect()}
    if renewed:
        _insert(layers, df, layer, name, overwrite=True, grouped=grouped)
    left = set(values) - renewed
    delete_partitions(layers, layer, name, column, [v for v in stored_partitions(layers, layer, name, column) if v in left])


def replace_range(
    layers: Layers, df: DataFrame, layer: str, name: str, column: str, lo: int, hi: int
) -> DataFrame:
    """Make ``df`` the rows of the stored partitions with ``lo <= column <= hi``.

    A rerun with the same rows changes nothing. Partitions outside the range
    stay as they are, unless ``df`` has rows for them.
    """
    if not layers.exists(layer, name):
        return layers.publish_table(df, layer, name, [column])
    inside = [v for v in stored_partitions(layers, layer, name, column) if lo <= v <= hi]
    replace_partitions(layers, df, layer, name, column, inside)
    return layers.read(layer, name)


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Reject repeated key names, unknown key columns and repeated key values."""
    if len(set(keys)) != len(keys) or not keys:
        raise RefreshError(f"key columns must be distinct and non-empty: {list(keys)}")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise RefreshError(f"unknown key columns: {missing}")
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise RefreshError(f"source repeats a key of {list(keys)}")


def partition_columns(layers: Layers, layer: str, name: str) -> list[str]:
    cols = layers.spark.catalog.listColumns(layers.stored(layer, name))
    return [c.name for c in cols if c.isPartition]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_by_key(
    layers: Layers, source: DataFrame, layer: str, name: str, keys: Sequence[str], partition_column: str
) -> DataFrame:
    """Upsert ``source`` into ``layer.name`` by ``keys``.

    Result: every source row plus every target row whose key the source lacks.
    Only partitions holding a source row are rewritten (dynamic overwrite);
    the merged rows of those partitions are checkpointed first, because the
    write replaces files the merge reads.
    """
    checkpoint_dir(layers.spark)
    source = source.checkpoint()
    check_keys(source, keys)
    if partition_column not in keys:
        raise RefreshError(f"partition column {partition_column} must be part of the key")
    if not layers.exists(layer, name):
        return layers.publish_table(source, layer, name, [partition_column])
    target = layers.read(layer, name)
    missing = [k for k in keys if k not in target.columns]
    if missing:
        raise RefreshError(f"unknown key columns in target: {missing}")
    if partition_column not in partition_columns(layers, layer, name):
        # An unpartitioned target is rewritten whole, as a new version.
        kept = target.join(source.select(*keys), _null_safe_on(target, source, keys), "left_anti")
        merged = kept.unionByName(source.select(*target.columns))
        checkpoint_dir(layers.spark)
        return layers.publish_table(merged.checkpoint(eager=True), layer, name, [partition_column])
    touched = source.select(partition_column).distinct()
    in_touched = target.join(touched, partition_column, "left_semi")
    kept = in_touched.join(source, _null_safe_on(in_touched, source, keys), "left_anti")
    checkpoint_dir(layers.spark)
    merged = kept.unionByName(source.select(*target.columns)).checkpoint(eager=True)
    _insert(layers, merged, layer, name, overwrite=True)
    return layers.read(layer, name)


def overwrite_partitions(layers: Layers, df: DataFrame, layer: str, name: str, column: str) -> DataFrame:
    """Write ``df`` into ``layer.name`` replacing only the ``column`` partitions it has rows for.

    A missing table is created partitioned by ``column``.  An existing table
    that is not partitioned that way is rewritten whole as a new version:
    its rows outside the new partitions plus ``df``.  ``df`` must not read
    the partitions it replaces (checkpoint it first if it does).
    """
    if not layers.exists(layer, name):
        return layers.publish_table(df, layer, name, [column])
    if column in partition_columns(layers, layer, name):
        _insert(layers, df, layer, name, overwrite=True)
        return layers.read(layer, name)
    target = layers.read(layer, name)
    kept = target.join(df.select(column).distinct(), column, "left_anti")
    checkpoint_dir(layers.spark)
    merged = kept.unionByName(df.select(*target.columns)).checkpoint(eager=True)
    return layers.publish_table(merged, layer, name, [column])
