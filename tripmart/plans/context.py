"""One run's inputs: raw tables of a data folder and the frames derived from them.

Everything is lazy and memoised per run, so a job that needs valid trips of
four services plans each service's staging once.  With ``layers`` set, the
tagged table of each service is stored once and both splits read it.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ..services import SERVICE_ORDER, SERVICES
from ..session import as_of_text, checkpoint_dir, ensure_utc, new_run_id
from ..sources.layers import STAGING, Layers, rebalanced
from ..sources.load import RAW_LAYER, ZONE_TABLE
from ..sources.raw import conform_to_schema, read_raw_trips, read_zones
from . import reports, staging, warehouse


class TripInputs:
    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, layers: Layers | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of_text(as_of)
        self.layers = layers
        self._memo: dict = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # raw and staged -------------------------------------------------------
    def raw(self, service: str) -> DataFrame:
        return self._get(("raw", service), lambda: read_raw_trips(self.spark, self.data_dir, service))

    def use_raw(self, service: str, rows: DataFrame) -> None:
        """Take ``rows`` for the service's raw trips, such as some of its months."""
        self._memo[("raw", service)] = rows

    def staged(self, service: str) -> DataFrame:
        return self._get(("staged", service), lambda: staging.stage_trips(self.raw(service), service))

    def tagged(self, service: str) -> DataFrame:
        def build():
            return staging.tag_trips(self.staged(service), service, self.as_of) if self.layers is None else self.store_tagged(service, self.layers)

        return self._get(("tagged", service), build)

    def store_tagged(self, service: str, layers: Layers, layer: str = STAGING) -> DataFrame:
        """The tagged table of one service, stored by file month, so that a later refresh writes its own months only.

        Rows are brought together by month while they are raw: they are a
        third as wide as the tagged ones.
        """
        survivors = rebalanced(staging.dedup_trips(self.raw(service), service), ["yearmonth"])
        tagged = staging.tag_trips(staging.conform_trips(survivors, service), service, self.as_of)
        return layers.publish_table(tagged, layer, f"tag_{service}_trips", ["yearmonth"], grouped=True).select(*tagged.columns)

    def valid(self, service: str) -> DataFrame:
        return self._get(("valid", service), lambda: staging.valid_trips(self.tagged(service)))

    def quarantined(self, service: str) -> DataFrame:
        return self._get(("quarantined", service), lambda: staging.quarantined_trips(self.tagged(service)))

    def valid_all(self) -> dict[str, DataFrame]:
        return {s: self.valid(s) for s in SERVICE_ORDER}

    # zones ----------------------------------------------------------------
    @cached_property
    def raw_zones(self) -> DataFrame:
        return read_zones(self.spark, self.data_dir)

    @cached_property
    def zones(self) -> DataFrame:
        return staging.stage_zones(self.raw_zones)

    # warehouse ------------------------------------------------------------
    def fact_metered(self) -> DataFrame:
        return self._get(
            "fact_metered", lambda: warehouse.fact_metered_trips(self.valid("yellow"), self.valid("green"))
        )

    def fact_for_hire(self) -> DataFrame:
        return self._get(
            "fact_for_hire", lambda: warehouse.fact_for_hire_trips(self.valid("fhv"), self.valid("fhvhv"))
        )

    def dim_datetime(self) -> DataFrame:
        return self._get("dim_datetime", lambda: warehouse.dim_datetime(self.valid_all()))

    def dim_trip_status(self) -> DataFrame:
        return self._get(
            "dim_trip_status", lambda: warehouse.dim_trip_status(self.valid("green"), self.valid("yellow"))
        )

    def dim_base_num_sr(self) -> DataFrame:
        return self._get(
            "dim_base_num_sr", lambda: warehouse.dim_base_num_sr(self.valid("fhv"), self.valid("fhvhv"))
        )

    def dim_industry_type(self) -> DataFrame:
        return self._get("dim_industry_type", lambda: warehouse.dim_industry_type(self.spark))

    def dim_zones(self) -> DataFrame:
        return warehouse.dim_zones(self.zones)

    def store_marts(self) -> TripInputs:
        """Write valid trips and dimensions once, for jobs that read them many times.

        They go to a new folder beside the checkpoints, as Parquet, so that
        each later read takes only the columns it needs. Facts are not written:
        each of their columns follows from the stored valid trip itself.
        """
        folder = f"{checkpoint_dir(self.spark)}/marts-{new_run_id()}"
        steps = {("valid", s): partial(self.valid, s) for s in SERVICE_ORDER}
        marts = (self.dim_datetime, self.dim_trip_status, self.dim_base_num_sr)
        steps.update({mart.__name__: mart for mart in marts})
        for key, build in steps.items():
            path = f"{folder}/{key if isinstance(key, str) else '_'.join(key)}"
            build().write.parquet(path)
            self._memo[key] = self.spark.read.parquet(path)
        for fact in ("fact_metered", "fact_for_hire", "trips"):  # planned anew, from the stored trips
            self._memo.pop(fact, None)
        return self

    def trips(self) -> DataFrame:
        """Narrow union of both facts: month, industry, both ids, trip count."""
        return self._get("trips", lambda: reports.union_trips(self.fact_metered(), self.fact_for_hire()))

    def valid_with_service(self, *columns: str) -> DataFrame:
        """Chosen columns of every service's valid trips plus service and industry id."""
        from pyspark.sql import functions as F

        out = None
        for s in SERVICE_ORDER:
            one = self.valid(s).select(
                F.lit(s).alias("service"),
                F.lit(SERVICES[s].industry_type_id).cast("long").alias("industry_type_id"),
                *columns,
            )
            out = one if out is None else out.unionByName(one)
        return out


class LoadedInputs(TripInputs):
    """Inputs whose raw trips and zones are the raw tables in the catalog, as filled from delivered files."""

    def __init__(self, layers: Layers, as_of=None, raw_layer: str = RAW_LAYER):
        super().__init__(layers.spark, "", as_of, layers)
        self.raw_layer = raw_layer

    def raw(self, service: str) -> DataFrame:
        spec = SERVICES[service]
        return self._get(("raw", service), lambda: conform_to_schema(self.layers.read(self.raw_layer, spec.raw_table), spec.raw_schema))

    @cached_property
    def raw_zones(self) -> DataFrame:
        return self.layers.read(self.raw_layer, ZONE_TABLE)
