"""Seeded, looked-up, inferred and calendar dimensions.

* Vendor, taxi type and payment type hold fixed seed members only; codes seen in trips are
  never added, so an unseeded code on a valid trip is reported by the foreign-key check.
* Rate codes are the seeds plus an 'Unknown Rate Code' placeholder for every other code seen
  in the given feeds (rounded half to even), valid trips or not.
* Locations are the staged zone lookup, the unknown member -1 (unless the lookup has its
  own -1, which wins) and a placeholder with NULL attributes for every other pickup or
  dropoff id seen in the given feeds.
* The calendar has one row per day of a fixed range.

An existing member always wins over an inferred one (insert-if-absent semantics).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.expressions import (
    UNKNOWN_KEY,
    date_key,
    date_literal,
    day_name,
    is_weekend,
    iso_week,
    round_half_even_int,
)
from cabstar.operators.joins import insert_if_absent, union_keys
from cabstar.schemas import (
    DIM_LOCATION,
    DIM_PAYMENT_TYPE,
    DIM_RATE_CODE,
    DIM_TAXI_TYPE,
    DIM_VENDOR,
)

# Seed members of the fixed dimensions, in the order they are declared.
VENDOR_SEED = [
    (1, "Creative Mobile Technologies"),
    (2, "VeriFone Inc"),
    (-1, "Unknown Vendor"),
]
TAXI_TYPE_SEED = [
    (1, "Yellow", "Yellow taxi cabs - can pick up passengers anywhere in NYC"),
    (2, "Green", "Green taxi cabs - can pick up passengers in outer boroughs and upper Manhattan"),
    (-1, "Unknown", "Unknown taxi type"),
]
RATE_CODE_SEED = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (-1, "Unknown Rate Code"),
]
PAYMENT_TYPE_SEED = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
    (-1, "Unknown Payment Type"),
]
UNKNOWN_LOCATION = (-1, "Unknown", "Unknown", "Unknown")
PLACEHOLDER_RATE_CODE_NAME = "Unknown Rate Code"

CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)


def inline_rows(spark: SparkSession, rows, spec) -> DataFrame:
    """A literal relation typed as the dimension ``spec`` declares."""
    return spark.createDataFrame(rows, spec.struct)


def first_per_key(rows, key_index: int = 0) -> list[tuple]:
    """Literal rows with the first row of each key kept, as an insert-if-absent of seeds does."""
    seen, out = set(), []
    for r in rows:
        if r[key_index] not in seen:
            seen.add(r[key_index])
            out.append(tuple(r))
    return out


def _seeded(spark: SparkSession, rows, spec) -> DataFrame:
    # Seeds are a fixed literal list: resolved on the driver, no shuffle needed.
    return spark.createDataFrame(first_per_key(rows), spec.struct)


def dim_vendor(spark: SparkSession) -> DataFrame:
    return _seeded(spark, VENDOR_SEED, DIM_VENDOR)


def dim_taxi_type(spark: SparkSession) -> DataFrame:
    return _seeded(spark, TAXI_TYPE_SEED, DIM_TAXI_TYPE)


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return _seeded(spark, PAYMENT_TYPE_SEED, DIM_PAYMENT_TYPE)


def observed_rate_codes(feeds: Sequence[DataFrame]) -> DataFrame:
    """Distinct non-NULL rate codes of staged feeds, rounded half to even."""
    out = None
    for f in feeds:
        codes = f.select(round_half_even_int("ratecodeid").alias("rate_code_id")).where(F.col("rate_code_id").isNotNull())
        out = codes if out is None else out.unionByName(codes)
    return out.distinct()


def infer_rate_codes(dim: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Add a placeholder member for every observed rate code the dimension lacks."""
    placeholders = observed_rate_codes(feeds).select(
        "rate_code_id", F.lit(PLACEHOLDER_RATE_CODE_NAME).alias("rate_code_name")
    )
    return insert_if_absent(dim, placeholders, "rate_code_id")


def dim_rate_code(spark: SparkSession, feeds: Sequence[DataFrame]) -> DataFrame:
    """Seven seeds plus placeholders for other codes of ``feeds`` (staged yellow by default)."""
    return infer_rate_codes(_seeded(spark, RATE_CODE_SEED, DIM_RATE_CODE), feeds)


def location_members(spark: SparkSession, lookup: DataFrame) -> DataFrame:
    """Staged lookup rows as location members plus the unknown member -1.

    The lookup's own -1, if any, wins over the sentinel.
    """
    from_lookup = lookup.select(
        F.col("locationid").cast("int").alias("location_id"),
        F.col("borough"),
        F.col("zone"),
        F.col("service_zone"),
    )
    sentinel = spark.createDataFrame([UNKNOWN_LOCATION], DIM_LOCATION.struct)
    absent = sentinel.join(from_lookup.where(F.col("location_id") == UNKNOWN_KEY).select("location_id"), "location_id", "left_anti")
    return from_lookup.unionByName(absent)


def observed_locations(feeds: Sequence[DataFrame]) -> DataFrame:
    """Distinct non-NULL pickup and dropoff ids of staged feeds, one scan per feed."""
    out = None
    for f in feeds:
        ids = union_keys(f, ["pulocationid", "dolocationid"], "location_id")
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def infer_locations(dim: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Add a member with NULL attributes for every observed id the dimension lacks."""
    placeholders = observed_locations(feeds).select(
        F.col("location_id").cast("int"),
        F.lit(None).cast("string").alias("borough"),
        F.lit(None).cast("string").alias("zone"),
        F.lit(None).cast("string").alias("service_zone"),
    )
    return insert_if_absent(dim, placeholders, "location_id")


def dim_location(spark: SparkSession, lookup: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Lookup members, the unknown member and placeholders for ids of ``feeds``."""
    return infer_locations(location_members(spark, lookup), feeds)


def date_series(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``date``."""
    days = (end - start).days + 1
    return spark.range(0, days, numPartitions=1).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("date"))


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """The calendar: date key, parts, padded day name, ISO week and weekend flag."""
    d = F.col("date")
    return date_series(spark, start, end).select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_of_week"),
        iso_week(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )


def calendar_days(start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> int:
    """Rows of :func:`dim_date` for a range; a static bound for broadcasting it."""
    return (end - start).days + 1


SEEDED_ROWS = {
    "dim_vendor": len(VENDOR_SEED),
    "dim_taxi_type": len(TAXI_TYPE_SEED),
    "dim_payment_type": len(PAYMENT_TYPE_SEED),
}
