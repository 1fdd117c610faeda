import datetime as dt
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabstar.operators import access
from cabstar.plans.inputs import TripSources
from cabstar.schemas import FACT_TRIPS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clustered_round_trip_and_pruning(spark, sf001):
    fact = TripSources.from_folder(spark, sf001, lookup=False).fact()
    path = access.write_clustered(fact, f"{tempfile.mkdtemp(prefix='cabstar-layout-')}/fact", rows_per_file=500)
    back = access.read_clustered(spark, path, FACT_TRIPS.column_names)
    assert back.columns[:25] == FACT_TRIPS.column_names
    assert sorted(map(tuple, back.drop("pickup_date").collect())) == sorted(map(tuple, fact.collect()))
    counts = {(r.taxi_type_id, r.pickup_date): r.trips for r in access.partition_counts(back).collect()}
    assert sum(counts.values()) == fact.count()

    day = access.trips_by_day(back, "2024-01-20", location=148)
    assert "pickup_date" in _plan(day).split("PartitionFilters")[1][:300]
    assert day.count() == access.trips_by_day(fact, "2024-01-20", location=148).count()

    window = access.trips_by_time(back, "pickup_datetime", "2024-01-15 00:00:00", "2024-01-16 00:00:00")
    assert "PartitionFilters" in _plan(window)
    assert window.count() == access.trips_by_time(fact, "pickup_datetime", "2024-01-15 00:00:00", "2024-01-16 00:00:00").count()

    drop = access.trips_by_time(back, "dropoff_datetime", "2024-01-15 00:00:00", "2024-01-16 00:00:00")
    assert drop.count() == access.trips_by_time(fact, "dropoff_datetime", "2024-01-15 00:00:00", "2024-01-16 00:00:00").count()


def test_new_trips_are_numbered_while_they_are_written(spark, sf001):
    trips = TripSources.from_folder(spark, sf001, lookup=False).trip_rows()
    path = access.write_numbered(trips, f"{tempfile.mkdtemp(prefix='cabstar-layout-')}/fact", rows_per_task=300)
    back = spark.read.parquet(path)
    rows = back.select("trip_id", "taxi_type_id", "pickup_datetime").orderBy("trip_id").collect()
    assert [r.trip_id for r in rows] == list(range(1, trips.count() + 1))
    order = [(r.taxi_type_id, r.pickup_datetime) for r in rows]
    assert order == sorted(order)
    assert back.select(trips.columns).exceptAll(trips).isEmpty()


def test_ids_and_times_are_stored_without_dictionaries(spark, sf001):
    trips = TripSources.from_folder(spark, sf001, lookup=False).trip_rows()
    numbered = access.write_numbered(trips, f"{tempfile.mkdtemp(prefix='cabstar-layout-')}/fact")
    clustered = access.write_clustered(spark.read.parquet(numbered).drop("pickup_date"), f"{tempfile.mkdtemp(prefix='cabstar-layout-')}/fact")
    for path in (numbered, clustered):
        group = pq.read_metadata(max(Path(path).rglob("*.parquet"), key=lambda f: f.stat().st_size)).row_group(0)
        columns = [group.column(i) for i in range(group.num_columns)]
        looked_up = {c.path_in_schema for c in columns if any("DICTIONARY" in e for e in c.encodings)}
        assert not looked_up & {"trip_id", "pickup_datetime", "dropoff_datetime"}
        assert {"pickup_location_id", "vendor_id"} <= looked_up


def test_rows_in_files_are_ordered_by_pickup(spark, sf001):
    fact = TripSources.from_folder(spark, sf001, lookup=False).fact()
    path = access.write_clustered(fact, f"{tempfile.mkdtemp(prefix='cabstar-layout-')}/fact")
    files = spark.read.parquet(path).select(F.input_file_name().alias("f"), "pickup_datetime")
    for f in [r.f for r in files.select("f").distinct().limit(5).collect()]:
        # Rows come back in file order for a single-file scan.
        times = [r.pickup_datetime for r in spark.read.parquet(f).select("pickup_datetime").collect()]
        assert times == sorted(times)


def test_selection_by_keys_and_time_are_half_open(spark):
    t = dt.datetime(2024, 1, 15)
    rows = [(1, 2, 1, t), (2, 2, 1, t + dt.timedelta(days=1)), (3, 1, 1, t - dt.timedelta(microseconds=1)), (4, -1, -1, t)]
    df = spark.createDataFrame(rows, "trip_id long, vendor_id int, payment_type int, pickup_datetime timestamp_ntz")
    assert [r.trip_id for r in access.trips_by_keys(df, vendor_id=2, payment_type=1).collect()] == [1, 2]
    assert [r.trip_id for r in access.trips_by_keys(df, vendor_id=-1).collect()] == [4]
    got = access.trips_by_time(df, "pickup_datetime", "2024-01-15 00:00:00", "2024-01-16 00:00:00")
    assert sorted(r.trip_id for r in got.collect()) == [1, 4]
