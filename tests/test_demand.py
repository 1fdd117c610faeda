"""Shared rides, safe flows and forecasts: against pairings found by trying, and against what they promise."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from cabstar.plans import demand
from cabstar.plans.inputs import TripSources

START = dt.datetime(2024, 1, 1, 22)


def _most_pairs(times, wait):
    """The largest number of pairs at most ``wait`` apart, by trying every partner of the first departure."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    return max([_most_pairs(rest, wait), *(1 + _most_pairs(rest[:i] + rest[i + 1 :], wait) for i, t in enumerate(rest) if t - first <= wait)])


def test_saved_rides_are_the_most_possible(spark):
    rng = random.Random(5)
    routes = {(a, b): [START + dt.timedelta(seconds=60 * rng.randrange(200)) for _ in range(rng.randrange(1, 9))] for a, b in itertools.product(range(1, 6), repeat=2)}
    routes[7, 7] = [START + dt.timedelta(seconds=s) for s in (0, 0, 300, 601, 7190, 7210)]  # the whole wait, one second more, midnight
    rows = [(a, b, t) for (a, b), times in routes.items() for t in times] + [(-1, 3, START), (3, -1, START)]
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz")
    for wait in (5, 90):
        got = {(r[0], r[1]): (r.trips, r.rides_saved) for r in demand.shareable_report(trips, wait).collect()}
        assert got == {route: (len(times), _most_pairs(sorted(times), dt.timedelta(minutes=wait))) for route, times in routes.items()}


def test_safe_flows_release_no_small_group_and_no_trip_twice(spark, sf01):
    flows = demand.release_safe_flows(spark, sf01, k=2).checkpoint()
    assert flows.where("trips < 2").isEmpty() and flows.select("level").distinct().count() == 4
    assert flows.agg(F.sum("trips")).first()[0] <= demand.different_trips(spark, sf01).count()


def _errors(forecast):
    return forecast.agg(
        F.sum(F.pow(F.col("trips") - F.col("expected_trips"), 2)).alias("squares"), F.sum("trips").alias("trips"), F.sum("expected_trips").alias("expected")
    ).first()


def test_forecast_follows_zone_and_hour(spark, sf01):
    forecast = demand.forecast_zone_demand(spark, sf01).checkpoint()
    zones = TripSources.from_folder(spark, sf01).dim_location().count() - 1
    assert forecast.count() == forecast.select("location_id", "hour_start").distinct().count() == 168 * zones
    assert forecast.where("expected_trips IS NULL OR NOT expected_trips BETWEEN 0 AND 1e9").isEmpty()
    found = _errors(forecast)
    assert found.squares <= 1.3 * found.trips and abs(found.expected - found.trips) <= 0.15 * found.trips


def test_forecast_knows_nothing_of_later_trips(spark):
    rows = [(zone, START + dt.timedelta(hours=h)) for zone in (1, 2) for h in range(0, 24 * 20, zone)]
    later = [(1, dt.datetime(2024, 1, 25)), (1, dt.datetime(2024, 1, 25, 5)), (1, dt.datetime(2098, 1, 1)), (2, dt.datetime(2002, 1, 1))]
    locations = spark.createDataFrame([(-1,), (1,), (2,), (3,)], "location_id int")

    def forecast(trips):
        frame = spark.createDataFrame(trips, "pickup_location_id int, pickup_datetime timestamp_ntz")
        return {(r.location_id, r.hour_start): r for r in demand.forecast_report(frame, locations, "2024-01-25 00:00:00").collect()}

    before, after = forecast([r for r in rows if r[1] < dt.datetime(2024, 1, 25)]), forecast(rows + later)
    assert {k: r.expected_trips for k, r in before.items()} == {k: r.expected_trips for k, r in after.items()}
    assert after[1, dt.datetime(2024, 1, 25, 5)].trips == 1 and after[3, dt.datetime(2024, 1, 31, 23)].expected_trips == 0
    assert {r.location_id for r in after.values()} == {1, 2, 3}
    assert all(r.expected_trips == 0 for r in forecast([]).values())


def test_shared_rides_exchange_trips_before_repeats_are_dropped(spark, sf001):
    # Compared where they are read, nearly all trips of a file would stay in one task's memory.
    plan = demand.shareable_rides(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    below = plan.partition("Exchange hashpartitioning(vendor_id")[2]
    assert "FileScan" in below and "Aggregate" not in below
