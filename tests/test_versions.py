"""Published versions: loads without trips, repeated loads, reissued files, compaction, differences and pinned readers."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstar.operators import curve
from cabstar.plans import jobs, model, stored_trips
from cabstar.plans import warehouse as W
from cabstar.schemas import TRIP_COLUMNS, WAREHOUSE_TABLES, YELLOW_STAGING

START = dt.datetime(2024, 1, 10, 8)


def trips(spark, rows):
    """Made-up yellow rows: (pickup after START in hours, duration in hours, zone, total)."""
    values = []
    for after, hours, zone, total in rows:
        row = dict.fromkeys(YELLOW_STAGING.column_names)
        pickup = START + dt.timedelta(hours=after)
        row |= {"vendorid": 1, "payment_type": 1, "ratecodeid": 1.0, "pulocationid": zone, "dolocationid": 1, "trip_distance": 1.0}
        row |= {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(hours=hours), "total_amount": total}
        values.append(tuple(row.values()))
    return spark.createDataFrame(values, YELLOW_STAGING.struct)


def landed(spark, files):
    """Made-up landed files: (id, name, day of landing, totals of its trips)."""
    rows = []
    for file_id, name, day, totals in files:
        lines = [f"2024-02-0{1 + i % 3} 10:00:00,2024-02-0{1 + i % 3} 10:30:00,{total},1,{9000 + file_id},1,1,1" for i, total in enumerate(totals)]
        header = "tpep_pickup_datetime,tpep_dropoff_datetime,total_amount,trip_distance,pulocationid,dolocationid,vendorid,payment_type"
        rows.append((file_id, name, "yellow_tripdata", dt.datetime(2024, 3, day), "\n".join([header, *lines])))
    return spark.createDataFrame(rows, "file_id bigint, file_name string, target_table string, landed_at timestamp_ntz, content string")


@pytest.fixture
def wh(spark, sf001):
    warehouse = W.Warehouse(spark, tempfile.mkdtemp(prefix="cabstar-versions-"))
    green = jobs.raw_sources(spark, sf001, ("green_tripdata",))["green_tripdata"].limit(0)
    lookup = jobs.raw_sources(spark, sf001, ("taxi_zone_lookup",))["taxi_zone_lookup"]
    base = [(0, 1, 5, 10.0), (0, 1, 5, 10.0), (1, 24 * 20, 6, 20.0), (30, 2, 7, 30.0)]
    W.refresh(warehouse, {"yellow_tripdata": trips(spark, base), "green_tripdata": green, "taxi_zone_lookup": lookup})
    return warehouse


def totals(df):
    return Counter(r.total_amount for r in df.collect())


def test_loads_without_valid_trips(spark, wh, sf001):
    before = wh.table("all_taxi_trips").count()
    W.append_month(wh, {"yellow_tripdata": trips(spark, [(0, -1, 5, 1.0)])})
    assert wh.table("all_taxi_trips").count() == spark.table("dwh.all_taxi_trips").count() == before
    assert W.append_month(wh, {"yellow_tripdata": trips(spark, [(0, 1, 5, 1.0)])}).count() == before + 1
    # A whole warehouse without trips can be published, read and added to.
    raw = jobs.raw_sources(spark, sf001)
    none = {name: df if name == "taxi_zone_lookup" else df.limit(0) for name, df in raw.items()}
    counts = {r.table_name: r.row_count for r in W.refresh(wh, none).collect()}
    assert set(counts) | {"all_taxi_trips"} == {t.name for t in WAREHOUSE_TABLES} and counts.get("all_taxi_trips", 0) == 0
    assert spark.table("dwh.all_taxi_trips").count() == 0
    assert W.append_month(wh, {"yellow_tripdata": trips(spark, [(0, 1, 5, 1.0)])}).count() == 1


def test_a_month_tried_again_adds_nothing_twice(spark, wh, monkeypatch):
    folder = tempfile.mkdtemp(prefix="cabstar-month-") + "/yellow"
    trips(spark, [(50, 1, 8, 5.0)]).write.parquet(folder)
    month = {"yellow_tripdata": spark.read.parquet(folder)}
    attach = W.Warehouse.attach
    monkeypatch.setattr(W.Warehouse, "attach", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        W.append_month(wh, month)
    monkeypatch.setattr(W.Warehouse, "attach", attach)
    assert totals(W.append_month(wh, month)) == totals(W.append_month(wh, month)) == Counter({10.0: 2, 20.0: 1, 30.0: 1, 5.0: 1})


def test_dropoff_ranges_read_few_days_but_find_long_trips(spark, wh):
    W.append_month(wh, {"yellow_tripdata": trips(spark, [(24 * i, 1, 5, 1.0) for i in range(40)])})
    parts = wh.published()["all_taxi_trips"]
    start, end = "2024-01-30 00:00:00", "2024-01-31 00:00:00"
    condition = (F.col("dropoff_datetime") >= start) & (F.col("dropoff_datetime") < end)
    found = stored_trips.trips_reaching(spark, parts, start, end, condition)
    assert Counter(map(tuple, found.select(*TRIP_COLUMNS).collect())) == Counter(map(tuple, wh.table("all_taxi_trips").where(condition).select(*TRIP_COLUMNS).collect()))
    assert totals(found) == {20.0: 1, 1.0: 1}
    assert found._jdf.queryExecution().toString().count("pickup_date#") and "PartitionFilters: []" not in found._jdf.queryExecution().toString()
    read = stored_trips.stored_days(spark, parts).where(f"latest_dropoff >= '{start}' AND pickup_date <= '2024-01-31'").count()
    assert read == 3  # of 41 stored days


def test_a_pinned_reader_sees_one_version(spark, wh):
    pinned = wh.pin()
    before = {r.location_id: (r.trips, r.revenue) for r in jobs.trips_by_member(spark, pinned).collect()}
    W.append_month(wh, {"yellow_tripdata": trips(spark, [(50, 1, 5, 5.0), (50, 1, 9999, 5.0)])})
    assert {r.location_id: (r.trips, r.revenue) for r in jobs.trips_by_member(spark, pinned).collect()} == before
    after = {r.location_id: r.trips for r in jobs.trips_by_member(spark, wh.pin()).collect()}
    assert after[9999] == 1 and after[5] == before[5][0] + 1 and 9999 not in before
    with pytest.raises(LookupError):
        wh.pin(99)


def test_curve_takes_bits_in_turn(spark):
    row = spark.range(1).select(curve.interleaved([(F.lit(0b101), 3), (F.lit(0b01), 2), (F.lit(1), 1)]).alias("x")).first()
    assert row.x == 0b101011  # the highest bits of all, then the second ones, then the last


def test_trips_on_the_road(spark, sf001):
    fact = model.published_trips(spark, sf001).drop("pickup_date")
    one, two, both = (jobs.trips_on_the_road(spark, sf001, f"2024-01-15 {a}:00:00", f"2024-01-15 {b}:00:00") for a, b in (("08", "09"), ("09", "10"), ("08", "10")))
    plain = fact.where("pickup_datetime < '2024-01-15 09:00:00' AND dropoff_datetime > '2024-01-15 08:00:00'")
    assert sorted(one.collect()) == sorted(plain.collect())
    assert {r.trip_id for r in one.collect()} | {r.trip_id for r in two.collect()} == {r.trip_id for r in both.collect()}
    assert model.trips_by_time_range(spark, sf001, "dropoff_datetime").count() == fact.where("to_date(dropoff_datetime) = '2024-01-15'").count()
