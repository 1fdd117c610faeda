"""Declared tables of the trip warehouse.

Every table is described once by a :class:`TableSpec`: its namespace, ordered columns with
types, which columns are NOT NULL, the maximum length of bounded text columns, the primary
key and the foreign keys. Conformance (``cabstar.sources.staging``), the constraint checks
(``cabstar.operators.constraints``) and table creation (``cabstar.plans.warehouse``) all read
these specifications, so a rule is never written twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Display names of the column types, as listed by ``declared_columns``.
TYPE_NAMES = {
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "decimal(8,2)": "DECIMAL(8,2)",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP_NTZ",
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    not_null: bool = False
    max_length: int | None = None

    @property
    def type_name(self) -> str:
        return TYPE_NAMES[self.dtype]


@dataclass(frozen=True)
class TableSpec:
    namespace: str
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    references: dict[str, str] = field(default_factory=dict)

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.dtype), not c.not_null) for c in self.columns]
        )


def _cols(*specs) -> tuple[Column, ...]:
    return tuple(Column(*s) if isinstance(s, tuple) else Column(s, "double") for s in specs)


STAGING = "stg"
WAREHOUSE = "dwh"

YELLOW_STAGING = TableSpec(
    STAGING,
    "yellow_tripdata",
    _cols(
        ("vendorid", "int"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        ("store_and_fwd_flag", "string"),
        ("pulocationid", "int"),
        ("dolocationid", "int"),
        ("payment_type", "int"),
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        "airport_fee",
    ),
)

GREEN_STAGING = TableSpec(
    STAGING,
    "green_tripdata",
    _cols(
        ("vendorid", "int"),
        ("lpep_pickup_datetime", "timestamp_ntz"),
        ("lpep_dropoff_datetime", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"),
        "ratecodeid",
        ("pulocationid", "int"),
        ("dolocationid", "int"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        ("ehail_fee", "decimal(8,2)"),
        "improvement_surcharge",
        "total_amount",
        ("payment_type", "int"),
        ("trip_type", "int"),
        "congestion_surcharge",
        "airport_fee",
    ),
)

ZONE_LOOKUP_STAGING = TableSpec(
    STAGING,
    "taxi_zone_lookup",
    (
        Column("locationid", "int", True),
        Column("borough", "string", True, 50),
        Column("zone", "string", True, 100),
        Column("service_zone", "string", True, 50),
    ),
    key="locationid",
)

DIM_DATE = TableSpec(
    WAREHOUSE,
    "dim_date",
    (
        Column("date_id", "int", True),
        Column("date", "date", True),
        Column("year", "int", True),
        Column("month", "int", True),
        Column("day", "int", True),
        Column("day_of_week", "string", True, 20),
        Column("week_of_year", "int", True),
        Column("is_weekend", "boolean", True),
    ),
    key="date_id",
)

DIM_LOCATION = TableSpec(
    WAREHOUSE,
    "dim_location",
    (
        Column("location_id", "int", True),
        Column("borough", "string", False, 50),
        Column("zone", "string", False, 100),
        Column("service_zone", "string", False, 50),
    ),
    key="location_id",
)

DIM_PAYMENT_TYPE = TableSpec(
    WAREHOUSE,
    "dim_payment_type",
    (Column("payment_type_id", "int", True), Column("payment_type", "string", True, 50)),
    key="payment_type_id",
)

DIM_VENDOR = TableSpec(
    WAREHOUSE,
    "dim_vendor",
    (Column("vendor_id", "int", True), Column("vendor_name", "string", True, 100)),
    key="vendor_id",
)

DIM_TAXI_TYPE = TableSpec(
    WAREHOUSE,
    "dim_taxi_type",
    (
        Column("taxi_type_id", "int", True),
        Column("taxi_type_name", "string", True, 50),
        Column("taxi_type_description", "string", False, 200),
    ),
    key="taxi_type_id",
)

DIM_RATE_CODE = TableSpec(
    WAREHOUSE,
    "dim_rate_code",
    (Column("rate_code_id", "int", True), Column("rate_code_name", "string", True, 100)),
    key="rate_code_id",
)

FACT_TRIPS = TableSpec(
    WAREHOUSE,
    "all_taxi_trips",
    (
        Column("trip_id", "bigint", True),
        Column("vendor_id", "int"),
        Column("taxi_type_id", "int"),
        Column("pickup_datetime", "timestamp_ntz", True),
        Column("dropoff_datetime", "timestamp_ntz", True),
        Column("passenger_count", "double"),
        Column("trip_distance", "double"),
        Column("pickup_location_id", "int"),
        Column("dropoff_location_id", "int"),
        Column("payment_type", "int"),
        Column("fare_amount", "double"),
        Column("extra", "double"),
        Column("tip_amount", "double"),
        Column("tolls_amount", "double"),
        Column("improvement_surcharge", "double"),
        Column("total_amount", "double"),
        Column("congestion_surcharge", "double"),
        Column("airport_fee", "double"),
        Column("rate_code_id", "int"),
        Column("store_and_fwd_flag", "boolean"),
        Column("mta_tax", "double"),
        Column("trip_type", "int"),
        Column("ehail_fee", "double"),
        Column("created_at", "timestamp_ntz"),
        Column("updated_at", "timestamp_ntz"),
    ),
    key="trip_id",
    references={
        "vendor_id": "dim_vendor",
        "taxi_type_id": "dim_taxi_type",
        "pickup_location_id": "dim_location",
        "dropoff_location_id": "dim_location",
        "payment_type": "dim_payment_type",
        "rate_code_id": "dim_rate_code",
    },
)

STAGING_TABLES = (YELLOW_STAGING, GREEN_STAGING, ZONE_LOOKUP_STAGING)
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_PAYMENT_TYPE, DIM_VENDOR, DIM_TAXI_TYPE, DIM_RATE_CODE)
WAREHOUSE_TABLES = DIMENSIONS + (FACT_TRIPS,)
ALL_TABLES = STAGING_TABLES + WAREHOUSE_TABLES

# Fact columns without the generated key and the audit columns: what a trip maps to.
TRIP_COLUMNS = [c for c in FACT_TRIPS.column_names if c not in ("trip_id", "created_at", "updated_at")]

# Numeric measures of the fact, profiled per taxi type.
FACT_MEASURES = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
]


def spec(qualified_name: str) -> TableSpec:
    for t in ALL_TABLES:
        if t.qualified_name == qualified_name or t.name == qualified_name:
            return t
    raise KeyError(qualified_name)
