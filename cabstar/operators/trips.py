"""Trip validity and the mapping of staged feeds to fact columns.

A staged trip is valid when both timestamps are present, pickup is strictly before dropoff,
and trip_distance and total_amount are at least 0 (NULL or NaN fails). Zero distance, zero
total, negative fares and repeated rows all pass. The two feeds differ only in their
timestamp names and in which optional columns they carry, which :class:`Feed` records, so
one mapping serves both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.expressions import (
    flag_to_boolean,
    is_missing_number,
    key_or_unknown,
    round_half_even_int,
    typed_constant,
)
from cabstar.schemas import TRIP_COLUMNS

VALID = "valid"
# Rejection reasons, in the order the rules are tried.
REASONS = ("missing_time", "time_order", "distance", "total")


@dataclass(frozen=True)
class Feed:
    name: str
    taxi_type_id: int
    pickup: str
    dropoff: str
    has_airport_fee: bool
    has_trip_type: bool
    has_ehail_fee: bool


YELLOW = Feed("yellow", 1, "tpep_pickup_datetime", "tpep_dropoff_datetime", True, False, False)
# Staged green carries airport_fee, but the column is NULL-filled at staging.
GREEN = Feed("green", 2, "lpep_pickup_datetime", "lpep_dropoff_datetime", True, True, True)
FEEDS = {YELLOW.taxi_type_id: YELLOW, GREEN.taxi_type_id: GREEN}


def is_valid(feed: Feed) -> Column:
    """Both times present, pickup strictly before dropoff, distance and total >= 0."""
    pickup, dropoff = F.col(feed.pickup), F.col(feed.dropoff)
    distance, total = F.col("trip_distance"), F.col("total_amount")
    return (
        pickup.isNotNull()
        & dropoff.isNotNull()
        & (pickup < dropoff)
        & (distance >= 0)
        & (total >= 0)
        & ~F.isnan(distance)
        & ~F.isnan(total)
    )


def rejection_reason(feed: Feed) -> Column:
    """The first rule a staged row fails, or 'valid'."""
    pickup, dropoff = F.col(feed.pickup), F.col(feed.dropoff)
    distance, total = F.col("trip_distance"), F.col("total_amount")
    return (
        F.when(pickup.isNull() | dropoff.isNull(), F.lit("missing_time"))
        .when(~(pickup < dropoff), F.lit("time_order"))
        .when(is_missing_number(distance) | (distance < 0), F.lit("distance"))
        .when(is_missing_number(total) | (total < 0), F.lit("total"))
        .otherwise(F.lit(VALID))
    )


def trip_columns(feed: Feed) -> list[Column]:
    """The 22 fact columns of a staged feed (everything but trip_id and the audit times)."""
    mapped = {
        "vendor_id": key_or_unknown("vendorid").cast("int"),
        "taxi_type_id": typed_constant(feed.taxi_type_id, "int"),
        "pickup_datetime": F.col(feed.pickup),
        "dropoff_datetime": F.col(feed.dropoff),
        "passenger_count": F.col("passenger_count"),
        "trip_distance": F.col("trip_distance"),
        "pickup_location_id": key_or_unknown("pulocationid").cast("int"),
        "dropoff_location_id": key_or_unknown("dolocationid").cast("int"),
        "payment_type": key_or_unknown("payment_type").cast("int"),
        "fare_amount": F.col("fare_amount"),
        "extra": F.col("extra"),
        "tip_amount": F.col("tip_amount"),
        "tolls_amount": F.col("tolls_amount"),
        "improvement_surcharge": F.col("improvement_surcharge"),
        "total_amount": F.col("total_amount"),
        "congestion_surcharge": F.col("congestion_surcharge"),
        "airport_fee": F.col("airport_fee") if feed.has_airport_fee else typed_constant(None, "double"),
        "rate_code_id": key_or_unknown(round_half_even_int("ratecodeid")).cast("int"),
        "store_and_fwd_flag": flag_to_boolean("store_and_fwd_flag"),
        "mta_tax": F.col("mta_tax"),
        "trip_type": F.col("trip_type").cast("int") if feed.has_trip_type else typed_constant(None, "int"),
        "ehail_fee": F.col("ehail_fee").cast("double") if feed.has_ehail_fee else typed_constant(None, "double"),
    }
    return [mapped[name].alias(name) for name in TRIP_COLUMNS]


def valid_trips(staged: DataFrame, feed: Feed, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Valid rows of one staged feed, mapped to the 22 trip columns, with the further columns ``keep``."""
    return staged.where(is_valid(feed)).select(*trip_columns(feed), *keep)


def classified_trips(staged: DataFrame, feed: Feed, source: str | Column | None = None) -> DataFrame:
    """Every staged row of a feed mapped to trip columns, with its rejection ``reason``."""
    cols = [rejection_reason(feed).alias("reason")]
    if source is not None:
        cols.insert(0, (F.lit(source) if isinstance(source, str) else source).alias("source_table"))
    return staged.select(*cols, *trip_columns(feed))


def repeats_together(trips: DataFrame) -> DataFrame:
    """Trips dealt so that exact repeats lie in one task, ready to be grouped by all their columns.

    Few trips repeat, so grouping them where they are read would keep nearly all trips of a file in memory and exchange as many.
    """
    return trips.repartition(*TRIP_COLUMNS)
