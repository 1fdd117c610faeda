"""Trips under way and fare estimates, on made-up trips with results worked out by hand and on the trip tables."""

import datetime as dt

from pyspark.sql import functions as F

from cabstar.plans import fares, reports


def _at(text):
    return dt.datetime.fromisoformat(text)


def test_trips_under_way_by_hand(spark):
    rows = [
        (1, _at("2024-01-01 10:00:00"), _at("2024-01-01 10:30:00")),  # at 10:00 and 10:15; over at 10:30
        (1, _at("2024-01-01 10:14:59"), _at("2024-01-01 10:15:01")),
        (1, _at("2024-01-01 10:16:00"), _at("2024-01-01 10:29:00")),  # between two marks
        (1, _at("1969-12-31 23:50:00"), _at("1970-01-01 00:00:01")),
        (2, _at("2024-01-01 10:15:00"), _at("2024-01-01 10:15:01")),
    ]
    trips = spark.createDataFrame(rows, "taxi_type_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {(r.taxi_type_id, r.marked_at): r.trips for r in reports.under_way_report(trips).collect()}
    assert got == {
        (1, _at("2024-01-01 10:00:00")): 1,
        (1, _at("2024-01-01 10:15:00")): 2,
        (1, _at("1970-01-01 00:00:00")): 1,
        (2, _at("2024-01-01 10:15:00")): 1,
    }


def _trips(spark, rows):
    """Trips of (distance, rate code, fare)."""
    return spark.createDataFrame(rows, "trip_distance double, rate_code_id int, fare_amount double").select(
        "*",
        *(F.lit(1).alias(c) for c in ("taxi_type_id", "vendor_id", "pickup_location_id", "dropoff_location_id")),
        F.lit(None).cast("double").alias("passenger_count"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("pickup_datetime"),
    )


def test_estimate_is_the_median_of_trips_alike(spark):
    past = [(2.0, 1, f) for f in (9.0, 10.0, 1e6)] + [(2.0, 2, 70.0)] + [(9.0, 1, 30.0)] * 5 + [(9.0, 1, None)]
    medians = fares.median_fares(_trips(spark, past), least_trips=3).checkpoint()
    later = [(2.0, 1, 5.0), (2.0, 2, None), (9.0, 7, 1.0), (1e9, 1, 1.0), (float("nan"), None, 1.0), (None, None, 1.0)]
    got = [r.estimated_fare for r in fares.estimated_fares(_trips(spark, later), medians).collect()]
    # A rate code with one trip falls back on the distance: the median of 9, 10, 70 and a million is 10.
    assert sorted(got) == sorted([10.0, 10.0, 30.0, 30.0, 30.0, 30.0])


def test_estimates_beat_the_mean_fare(spark, sf01):
    got = fares.estimate_fares(spark, sf01)
    from cabstar.plans.inputs import TripSources

    trips = TripSources.from_folder(spark, sf01, lookup=False).trip_rows()
    mean = trips.where("pickup_datetime < timestamp_ntz'2024-01-25'").agg(F.avg("fare_amount")).first()[0]
    errors = got.agg(
        F.avg(F.abs(F.col("fare_amount") - F.col("estimated_fare"))).alias("own"),
        F.avg(F.abs(F.col("fare_amount") - mean)).alias("plain"),
        F.count_if(F.col("estimated_fare").isNull()).alias("missing"),
    ).first()
    assert errors["own"] <= 0.65 * errors["plain"] and errors["missing"] == 0
