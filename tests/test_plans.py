"""Plan properties that matter at scale, checked on the physical plans."""

import pytest
from pyspark.sql import functions as F

from cabstar.operators.joins import insert_if_absent
from cabstar.plans import quality, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.trips_revenue_by_type_borough,
        reports.daily_pickups_by_zone,
        reports.zone_to_zone_flows,
        reports.approx_trip_duration_quantiles,
        quality.observed_code_counts,
        quality.duplicate_trip_summary,
    ],
)
def test_reports_stay_in_the_jvm_and_combine_map_side(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Every trip-level aggregation has a partial step before its shuffle.
    assert "partial_count" in plan or "partial_sum" in plan


def test_trips_are_exchanged_before_repeats_are_grouped(spark, sf001):
    # Grouped where they are read, nearly all trips of a file would stay in one task's memory.
    below = _plan(quality.duplicate_trip_summary(spark, sf001)).partition("Exchange hashpartitioning(vendor_id")[2]
    assert "FileScan" in below and "Aggregate" not in below


def test_repeats_meet_whatever_the_sign_of_zero(spark, sf001):
    from cabstar.plans.inputs import TripSources

    trip = TripSources.from_folder(spark, sf001, lookup=False).trip_rows().limit(1).withColumn("airport_fee", F.lit(None).cast("double"))
    copies = [trip.withColumn("tip_amount", F.lit(v)) for v in (0.0, -0.0, 0.0, 1.0)]  # made up for the test
    trips = copies[0].unionByName(copies[1]).unionByName(copies[2]).unionByName(copies[3])
    assert [tuple(r)[1:] for r in quality.duplicates_report(trips).collect()] == [(4, 2, 1, 2)]


def test_scans_read_only_needed_columns_with_pushed_filters(spark, sf001):
    from cabstar.plans.inputs import TripSources

    trips = TripSources.from_folder(spark, sf001, lookup=False).trip_rows()
    plan = _plan(trips.groupBy("taxi_type_id").count())
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in plan
    yellow_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fare_amount" not in yellow_schema and "tip_amount" not in yellow_schema


def test_hot_zone_does_not_gather_in_one_task(spark):
    # Made-up trips where one zone holds half the rows.
    rows = [(148 if i % 2 == 0 else i % 50, 1.0) for i in range(20000)]
    df = spark.createDataFrame(rows, "pickup_location_id int, total_amount double").repartition(8)
    agg = df.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert {r.pickup_location_id: r.trips for r in agg.collect()}[148] == 10000


def test_insert_if_absent_keeps_existing_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "seed")], "id int, name string")
    incoming = spark.createDataFrame([(1, "new"), (2, "new"), (2, "new")], "id int, name string")
    once = insert_if_absent(target, incoming, "id")
    twice = insert_if_absent(once, incoming, "id")
    assert sorted(map(tuple, once.collect())) == [(1, "seed"), (2, "new")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
