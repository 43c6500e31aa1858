"""Read the raw tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..services import SERVICES, ZONE_RAW, ServiceSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns, matching names without regard to case.

    Columns the data lacks become typed NULLs; present ones are cast to the
    declared type (a no-op when the file already has it).
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_trips(spark: SparkSession, data_dir: str, service: str | ServiceSpec) -> DataFrame:
    spec = SERVICES[service] if isinstance(service, str) else service
    return conform_to_schema(read_table(spark, data_dir, spec.raw_table), spec.raw_schema)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_schema(read_table(spark, data_dir, "taxi_zone_lookup"), ZONE_RAW)
