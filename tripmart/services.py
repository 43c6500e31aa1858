"""The four trip services, described once and driven by one code path.

Each service differs only in its raw schema, the names of its time and
location columns, the columns it keeps, its industry id and its rule set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

DECIMAL = T.DecimalType(38, 9)


_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "timestamp": T.TimestampType()}


def _schema(ddl: str) -> T.StructType:
    """A nullable StructType from ``name type, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# Raw table schemas, every field nullable, in delivered column order.
GREEN_RAW = _schema(
    "VendorID bigint, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp,"
    " store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint,"
    " passenger_count bigint, trip_distance double, fare_amount double, extra double,"
    " mta_tax double, tip_amount double, tolls_amount double, ehail_fee double,"
    " improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint,"
    " congestion_surcharge double, yearmonth bigint"
)
YELLOW_RAW = _schema(
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp,"
    " passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string,"
    " PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double,"
    " extra double, mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double, congestion_surcharge double,"
    " yearmonth bigint"
)
FHV_RAW = _schema(
    "dispatching_base_num string, pickup_datetime timestamp, dropOff_datetime timestamp,"
    " PUlocationID bigint, DOlocationID bigint, SR_Flag bigint, Affiliated_base_number string,"
    " yearmonth bigint"
)
FHVHV_RAW = _schema(
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp,"
    " dropoff_datetime timestamp, PULocationID bigint, DOLocationID bigint, SR_Flag bigint,"
    " yearmonth bigint"
)
ZONE_RAW = _schema("locationid bigint, borough string, zone string, service_zone string")


@dataclass(frozen=True)
class ServiceSpec:
    """How one service's raw rows map onto the conformed trip shape."""

    name: str
    industry_type_id: int
    industry_type: str
    raw_table: str
    raw_schema: T.StructType
    pickup: str
    dropoff: str
    pickup_location: str
    dropoff_location: str
    metered: bool
    # staged column -> raw column for plain carried columns (besides keys)
    carried: tuple = field(default_factory=tuple)

    @property
    def key_columns(self) -> tuple:
        return (self.pickup, self.dropoff, self.pickup_location, self.dropoff_location)

    @property
    def tiebreak_columns(self) -> tuple:
        """yearmonth first, then every other non-key column in delivered order."""
        keys = {c.lower() for c in self.key_columns} | {"yearmonth"}
        rest = tuple(f.name for f in self.raw_schema.fields if f.name.lower() not in keys)
        return ("yearmonth",) + rest


GREEN = ServiceSpec(
    name="green",
    industry_type_id=1,
    industry_type="Green",
    raw_table="raw_green_trips",
    raw_schema=GREEN_RAW,
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    metered=True,
)
YELLOW = ServiceSpec(
    name="yellow",
    industry_type_id=0,
    industry_type="Yellow",
    raw_table="raw_yellow_trips",
    raw_schema=YELLOW_RAW,
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    metered=True,
)
FHV = ServiceSpec(
    name="fhv",
    industry_type_id=2,
    industry_type="FHV",
    raw_table="raw_fhv_trips",
    raw_schema=FHV_RAW,
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    pickup_location="PUlocationID",
    dropoff_location="DOlocationID",
    metered=False,
    carried=(
        ("dispatching_base_num", "dispatching_base_num"),
        ("sr_flag", "SR_Flag"),
        ("affiliated_base_number", "Affiliated_base_number"),
    ),
)
FHVHV = ServiceSpec(
    name="fhvhv",
    industry_type_id=3,
    industry_type="FHVHV",
    raw_table="raw_fhvhv_trips",
    raw_schema=FHVHV_RAW,
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    metered=False,
    carried=(
        ("dispatching_base_num", "dispatching_base_num"),
        ("hvfhs_license_num", "hvfhs_license_num"),
        ("sr_flag", "SR_Flag"),
    ),
)

SERVICES = {s.name: s for s in (YELLOW, GREEN, FHV, FHVHV)}
SERVICE_ORDER = ("yellow", "green", "fhv", "fhvhv")

# Industry dimension: id and display name of each service.
INDUSTRIES = ((0, "Yellow"), (1, "Green"), (2, "FHV"), (3, "FHVHV"))
