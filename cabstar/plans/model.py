"""Jobs that build the star schema's tables, and selections over the fact.

Each job takes ``(spark, folder)`` where ``folder`` holds the raw tables, stages them in
memory and returns the built table or selection as a DataFrame. Built tables are checked and
published in the catalog. Selections read the published fact, laid out by taxi type and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.expressions import ntz_literal
from cabstar.operators import access
from cabstar.operators import dimensions as dims
from cabstar.operators.joins import broadcast_if_bounded
from cabstar.plans.inputs import MANIFEST_SOURCE, TripSources, read_table
from cabstar.plans.published import published_parts, published_trips, published_warehouse
from cabstar.plans.stored_trips import trips_reaching
from cabstar.plans.warehouse import Warehouse
from cabstar.schemas import DIM_DATE, DIM_LOCATION, DIM_PAYMENT_TYPE, DIM_RATE_CODE, DIM_TAXI_TYPE, DIM_VENDOR, FACT_TRIPS
from cabstar.session import new_run_dir
from cabstar.sources.files import plan_ingest, preview, route_source_files as route_files


def build_dim_rate_code(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded rate codes plus a placeholder per other code seen in staged yellow rows."""
    codes = TripSources.from_folder(spark, folder, green=(), lookup=False).dim_rate_code()
    return Warehouse(spark, new_run_dir(spark, "dim_rate_code")).publish_table(DIM_RATE_CODE, codes)


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup members, the unknown member and placeholders for yellow-only ids."""
    locations = TripSources.from_folder(spark, folder, green=()).dim_location()
    return Warehouse(spark, new_run_dir(spark, "dim_location")).publish_table(DIM_LOCATION, locations)


def build_dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor dimension: three seeded members, whatever the trips hold."""
    return Warehouse(spark, new_run_dir(spark, "dim_vendor")).publish_table(DIM_VENDOR, dims.dim_vendor(spark))


def build_dim_taxi_type(spark: SparkSession, folder: str) -> DataFrame:
    """The taxi type dimension: three seeded members with descriptions."""
    return Warehouse(spark, new_run_dir(spark, "dim_taxi_type")).publish_table(DIM_TAXI_TYPE, dims.dim_taxi_type(spark))


def build_dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """The payment type dimension: seven seeded members; never inferred from trips."""
    return Warehouse(spark, new_run_dir(spark, "dim_payment_type")).publish_table(DIM_PAYMENT_TYPE, dims.dim_payment_type(spark))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar from 2020-01-01 to 2030-12-31."""
    return Warehouse(spark, new_run_dir(spark, "dim_date")).publish_table(DIM_DATE, dims.dim_date(spark))


def build_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips of both feeds, mapped to 25 columns, numbered 1..n, yellow first."""
    wh = Warehouse(spark, new_run_dir(spark, "fact"))
    src = TripSources.from_folder(spark, folder)
    return wh.publish_table(FACT_TRIPS, src.fact(), star_dimensions(spark, src))


def number_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi type: fact rows and the first and last trip id they received."""
    fact = TripSources.from_folder(spark, folder, lookup=False).fact()
    return fact.groupBy("taxi_type_id").agg(
        F.count(F.lit(1)).alias("trips"), F.min("trip_id").alias("first_trip_id"), F.max("trip_id").alias("last_trip_id")
    )


# -- selections -----------------------------------------------------------------------

DEFAULT_BOROUGH = "Northgate"


def trips_by_keys(spark: SparkSession, folder: str, **keys: int) -> DataFrame:
    """Fact trips equal on all given dimension keys; without any key, those of vendor 2 paying by card."""
    fact = published_trips(spark, folder)
    return access.trips_by_keys(fact, **(keys or {"vendor_id": 2, "payment_type": 1})).select(*FACT_TRIPS.column_names)


def trips_by_time_range(
    spark: SparkSession,
    folder: str,
    column: str = "pickup_datetime",
    start: str = "2024-01-15 00:00:00",
    end: str = "2024-01-16 00:00:00",
) -> DataFrame:
    """Fact trips whose pickup (or dropoff) time lies in [start, end)."""
    if column == "dropoff_datetime":
        in_range = (F.col(column) >= ntz_literal(start)) & (F.col(column) < ntz_literal(end))
        return trips_reaching(spark, published_parts(spark, folder), start, end, in_range).select(*FACT_TRIPS.column_names)
    return access.trips_by_time(published_trips(spark, folder), column, start, end).select(*FACT_TRIPS.column_names)


def trips_by_day_and_zone(
    spark: SparkSession, folder: str, day: str = "2024-01-20", pickup_location_id: int = 148, taxi_type_id: int | None = None
) -> DataFrame:
    """Fact trips picked up on one day in one pickup zone, optionally of one taxi type."""
    fact = published_trips(spark, folder)
    return access.trips_by_day(fact, day, pickup_location_id, taxi_type_id).select(*FACT_TRIPS.column_names)


def trips_by_zone_attributes(spark: SparkSession, folder: str, borough: str | None = None, zone: str | None = None) -> DataFrame:
    """Fact trips whose pickup member has exactly the given borough and/or zone (with neither: the default borough)."""
    if borough is None and zone is None:
        borough = DEFAULT_BOROUGH
    members = published_warehouse(spark, folder).table("dim_location")
    return access.trips_by_attributes(published_trips(spark, folder), members, borough, zone).select(*FACT_TRIPS.column_names)


def trips_by_calendar_month(spark: SparkSession, folder: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Fact trips picked up in one calendar month, with their calendar attributes."""
    fact = published_trips(spark, folder)
    return access.trips_by_month(fact, dims.dim_date(spark), year, month)


def denormalize(fact: DataFrame, dimensions: dict[str, DataFrame], location_rows: int | None = None) -> DataFrame:
    """Fact rows with every dimension's names and the pickup date's calendar attributes.

    Seeded dimensions and the calendar have fixed sizes and are always broadcast; the
    location dimension is broadcast only under the size limit. Each join is a left join on
    a unique key, so no trip is dropped or repeated.
    """
    vendor = dimensions["dim_vendor"].select("vendor_id", "vendor_name")
    taxi = dimensions["dim_taxi_type"].select("taxi_type_id", "taxi_type_name")
    pay = dimensions["dim_payment_type"].select(F.col("payment_type_id").alias("payment_type"), F.col("payment_type").alias("payment_type_name"))
    rate = dimensions["dim_rate_code"].select("rate_code_id", "rate_code_name")
    loc = broadcast_if_bounded(dimensions["dim_location"], location_rows)
    cal = dimensions["dim_date"].select(F.col("date").alias("__pickup_date"), "date_id", "day_of_week", "is_weekend")
    out = (
        fact.join(F.broadcast(vendor), "vendor_id", "left")
        .join(F.broadcast(taxi), "taxi_type_id", "left")
        .join(F.broadcast(pay), "payment_type", "left")
        .join(broadcast_if_bounded(rate), "rate_code_id", "left")
        .join(
            loc.select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")),
            "pickup_location_id",
            "left",
        )
        .join(
            loc.select(F.col("location_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")),
            "dropoff_location_id",
            "left",
        )
        .join(F.broadcast(cal), F.col("pickup_datetime").cast("date") == F.col("__pickup_date"), "left")
    )
    return out.select(
        *FACT_TRIPS.column_names,
        "vendor_name",
        "taxi_type_name",
        "payment_type_name",
        "rate_code_name",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "date_id",
        "day_of_week",
        "is_weekend",
    )


def star_dimensions(spark: SparkSession, src: TripSources) -> dict[str, DataFrame]:
    return {
        "dim_vendor": dims.dim_vendor(spark),
        "dim_taxi_type": dims.dim_taxi_type(spark),
        "dim_payment_type": dims.dim_payment_type(spark),
        "dim_rate_code": src.dim_rate_code(),
        "dim_location": src.dim_location(),
        "dim_date": dims.dim_date(spark),
    }


def wide_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips joined to every dimension as one wide table (not written)."""
    src = TripSources.from_folder(spark, folder)
    fact = src.fact()
    dimensions = star_dimensions(spark, src)
    dimensions["dim_location"] = dimensions["dim_location"].checkpoint()
    dimensions["dim_rate_code"] = dimensions["dim_rate_code"].checkpoint()
    return denormalize(fact, dimensions)


# -- sources --------------------------------------------------------------------------


def route_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """How each listed source file would be read: csv, parquet or unsupported."""
    return route_files(read_table(spark, folder, MANIFEST_SOURCE))


def plan_ingest_from_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Files each staging table would load, once each, per read format."""
    return plan_ingest(read_table(spark, folder, MANIFEST_SOURCE))


def preview_source_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the yellow source file exactly as stored."""
    return preview(read_table(spark, folder, "yellow_tripdata"), n)

