"""Publish models into layer namespaces (catalog databases).

Every version of a table is written to a folder of its own and registered as
``name__<version>``. The name that readers use is a view of the current
version. Replacing that view is one change in the catalog, so readers see the
old version or the new one, whole, and never none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import new_run_id, warehouse_root

DEFAULT_LAYER = "staging"
STAGING, WAREHOUSE, REPORTING = "staging", "dwh", "rpt"

# Properties of a published name: the table it shows, and the one before.
CURRENT, PREVIOUS = "tripmart.current", "tripmart.previous"


def layer_name(layer: str | None) -> str:
    """Trimmed layer name; an empty or missing name means ``staging``."""
    name = (layer or "").strip()
    return name or DEFAULT_LAYER


class Layers:
    """Writes models under ``<root>/<layer>/<name>/<version>`` and registers them."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def ensure(self, layer: str | None) -> str:
        db = layer_name(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")
        return db

    def version_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/v={new_run_id()}"

    def exists(self, layer: str | None, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer_name(layer)}.{name}")

    def read(self, layer: str | None, name: str) -> DataFrame:
        return self.spark.table(f"`{layer_name(layer)}`.`{name}`")

    def stored(self, layer: str | None, name: str) -> str:
        """Qualified name of the table that holds the current version of ``layer.name``, for changes in place."""
        return f"`{layer_name(layer)}`.`{self._properties(layer, name)[CURRENT]}`"

    def _properties(self, layer: str | None, name: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES `{layer_name(layer)}`.`{name}`").collect()}

    def drop(self, layer: str | None, name: str) -> None:
        """Take ``layer.name`` out of the catalog; its files stay."""
        if self.exists(layer, name):
            table = self.stored(layer, name)
            self.spark.sql(f"DROP VIEW `{layer_name(layer)}`.`{name}`")
            self.spark.sql(f"DROP TABLE {table}")

    def publish_table(
        self,
        df: DataFrame,
        layer: str | None,
        name: str,
        partition_by: Sequence[str] = (),
        comments: Mapping[str, str] | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``layer.name`` and switch to it.

        ``comments`` describes columns, by their name in lower case. With
        ``grouped``, the rows already come partition by partition (from a
        table partitioned alike, or after ``rebalanced``) and are written
        where they are. Files are packed with zstd, which halves hashed keys.
        """
        db = self.ensure(layer)
        parts = list(partition_by)
        schema = _with_parts_last(df, parts).schema
        path = self.version_path(db, name)
        if parts and not grouped:
            df = rebalanced(df, parts)
        writer = df.write.mode("errorifexists").format("parquet").option("compression", "zstd")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.save(path)
        return self.point_to(db, name, path, parts, schema, comments or {})

    def point_to(self, layer: str, name: str, path: str, parts: list, schema: T.StructType, comments: Mapping[str, str]) -> DataFrame:
        """Make ``layer.name`` show the table in the folder ``path``.

        The version that it showed stays in the catalog until the next switch,
        for queries that are still reading it. Files of old versions stay.
        """
        db = self.ensure(layer)
        version = f"{name}__{path.rsplit('-', 1)[-1]}"

        def columns(kinds: bool) -> str:
            described = {f.name: comments.get(f.name.lower(), "").replace("'", "\\'") for f in schema}
            return ", ".join(
                f"`{f.name}`" + (f" {f.dataType.simpleString()}" if kinds else "") + (f" COMMENT '{described[f.name]}'" if described[f.name] else "")
                for f in schema
            )

        partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        self.spark.sql(f"CREATE TABLE `{db}`.`{version}` ({columns(True)}) USING parquet OPTIONS ('compression' = 'zstd'){partitioned} LOCATION '{path}'")
        if parts:
            self.spark.sql(f"ALTER TABLE `{db}`.`{version}` RECOVER PARTITIONS")
        shown = self._properties(db, name) if self.exists(db, name) else {}
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{db}`.`{name}` ({columns(False)})"
            f" TBLPROPERTIES ('{CURRENT}' = '{version}', '{PREVIOUS}' = '{shown.get(CURRENT, '')}')"
            f" AS SELECT * FROM `{db}`.`{version}`"
        )
        if shown.get(PREVIOUS):
            self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{shown[PREVIOUS]}`")
        return self.read(db, name)

    def publish_view(self, df: DataFrame, layer: str | None, name: str, source: str | None = None) -> DataFrame:
        """Create the view ``layer.name`` with the columns of ``df``, for every session that shares the catalog.

        ``source`` names a stored table of the layer that holds the rows of
        ``df``. Without one, ``df`` is written to a new folder for the view to read.
        """
        db = self.ensure(layer)
        if source is None:
            path = self.version_path(db, name)
            df.write.parquet(path)
            stored = f"parquet.`{path}`"
        else:
            stored = f"`{db}`.`{source}`"
        columns = ", ".join(f"`{c}`" for c in df.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS SELECT {columns} FROM {stored}")
        return self.spark.table(f"`{db}`.`{name}`")


def rebalanced(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    With adaptive execution on, the ``rebalance`` hint splits a large
    partition value (a busy month or day) over several tasks and merges small
    ones, so each partition folder gets a few well-sized files instead of one
    file per task, and no single task writes a whole month.  Without adaptive
    execution the rows are written as they are.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        return df
    return df.hint("rebalance", *parts)


def _with_parts_last(df: DataFrame, parts: list) -> DataFrame:
    rest = [c for c in df.columns if c not in parts]
    return df.select(*rest, *parts)
