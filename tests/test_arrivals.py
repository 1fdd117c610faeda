"""Days restated and late trips found as deliveries arrive, against plain loops over all rows."""

import datetime as dt
import decimal
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabstar.plans.inputs import read_table
from cabstar.streaming import arrivals

HOUR = dt.timedelta(hours=1)


def _valid(rows):
    for r in rows:
        if None not in (r.pickup_datetime, r.dropoff_datetime, r.trip_distance, r.total_amount) and r.pickup_datetime < r.dropoff_datetime:
            if r.trip_distance >= 0 and r.total_amount >= 0:  # false for NaN
                yield r


@pytest.fixture(scope="module")
def delivered(spark, sf01):
    """The deliveries, with a made-up trip whose clock is years ahead in the first one."""
    trips = read_table(spark, sf01, "trip_arrivals")
    ahead = trips.orderBy("landed_at").limit(1).select(
        F.lit(-1).cast("bigint").alias("arrival_id"), "landed_at", F.lit(1).alias("taxi_type_id"), F.lit("2031-05-05 10:00:00").cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit("2031-05-05 10:10:00").cast("timestamp_ntz").alias("dropoff_datetime"), F.lit(None).cast("int").alias("pickup_location_id"),
        F.lit(1.0).alias("trip_distance"), F.lit(2.5).alias("total_amount"),
    )
    return trips.unionByName(ahead).checkpoint()


def _landing(delivered, parts):
    """A folder that so far holds the first of ``parts`` files, and a function that adds the others, rows of all deliveries in each."""
    folder = tempfile.mkdtemp(prefix="cabstar-arrivals-")

    def land(chosen):
        for i in chosen:
            delivered.where(F.pmod(F.hash("arrival_id"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i}")

    land([0])
    return f"{folder}/*", lambda: land(range(1, parts))


def test_days_are_restated_whatever_the_batches(spark, delivered):
    first = {}
    for r in _valid(delivered.collect()):
        trip = tuple(r[c] for c in arrivals.TRIP)
        first[trip] = min(first.get(trip, r.landed_at), r.landed_at)
    added = defaultdict(list)
    for trip, landed in first.items():
        added[trip[1].date(), trip[0], landed].append(decimal.Decimal(str(trip[5])).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
    expected, known = {}, defaultdict(lambda: (0, decimal.Decimal(0)))
    for key in sorted(added):
        known[key[:2]] = (known[key[:2]][0] + len(added[key]), known[key[:2]][1] + sum(added[key]))
        expected[key] = (len(added[key]), *known[key[:2]])

    pattern, land_others = _landing(delivered, 3)
    root = tempfile.mkdtemp(prefix="cabstar-stream-")
    arrivals.stream_restated_days(spark, pattern, root)
    land_others()  # after a stop, further files bring trips of the same deliveries
    for _ in range(2):  # running again changes nothing
        days = arrivals.stream_restated_days(spark, pattern, root, max_files_per_batch=1).collect()
        assert len(days) == len(expected) and {tuple(r[:3]): tuple(r[3:]) for r in days} == expected


def test_trips_that_land_after_their_hour_closed_are_late(spark, delivered):
    expected = defaultdict(lambda: [0, 0])
    for r in _valid(delivered.collect()):
        hour = r.pickup_datetime.replace(minute=0, second=0, microsecond=0)
        expected[hour, r.taxi_type_id][r.landed_at >= hour + 9 * HOUR] += 1
    pattern, land_others = _landing(delivered, 2)
    root = tempfile.mkdtemp(prefix="cabstar-stream-")
    arrivals.stream_late_arrivals(spark, pattern, root, 480)
    land_others()
    found = arrivals.stream_late_arrivals(spark, pattern, root, 480).collect()
    assert {(r.window_start, r.taxi_type_id): [r.trips, r.late_trips] for r in found} == expected
    late, every = sum(r.late_trips for r in found), sum(r.trips + r.late_trips for r in found)
    assert 0 < late < 0.1 * every and all(r.window_end == r.window_start + HOUR for r in found)
