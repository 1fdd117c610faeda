import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cabstar.operators import constraints as C
from cabstar.operators import dimensions as D
from cabstar.plans import warehouse as W
from cabstar.plans.inputs import read_table
from cabstar.schemas import WAREHOUSE_TABLES, ZONE_LOOKUP_STAGING
from cabstar.sources.staging import stage_zone_lookup

SOURCES = ("yellow_tripdata", "yellow_tripdata_text", "green_tripdata", "taxi_zone_lookup")


def sources(spark, folder, names=SOURCES):
    return {n: read_table(spark, folder, n) for n in names}


def fresh_root():
    return tempfile.mkdtemp(prefix="cabstar-wh-")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def published(spark, sf001):
    wh = W.Warehouse(spark, fresh_root())
    first = counts(W.refresh(wh, sources(spark, sf001)))
    return wh, first


def test_refresh_publishes_seven_tables(spark, published, sf001):
    wh, first = published
    assert set(first) == {t.name for t in WAREHOUSE_TABLES}
    assert first["dim_date"] == 4018 and first["dim_vendor"] == 3 and first["dim_payment_type"] == 7
    raw = sources(spark, sf001)
    staged = raw["yellow_tripdata"].count() + raw["yellow_tripdata_text"].count()
    assert spark.table("stg.yellow_tripdata").count() == staged
    assert spark.table("dwh.all_taxi_trips").count() == first["all_taxi_trips"]


def test_failed_refresh_keeps_previous_version(spark, published, sf001):
    wh, first = published
    before = wh.table("all_taxi_trips").select("trip_id", "created_at").collect()
    bad = sources(spark, sf001)
    lookup = bad["taxi_zone_lookup"]
    # A repeated zone id, made up for this test, must stop the load.
    bad["taxi_zone_lookup"] = lookup.unionByName(lookup.limit(1))
    with pytest.raises(C.ConstraintViolation):
        W.refresh(wh, bad)
    assert counts(wh.row_counts()) == first
    after = wh.table("all_taxi_trips").select("trip_id", "created_at").collect()
    assert sorted(before) == sorted(after)


def test_orphan_location_on_valid_green_row_blocks_publication(spark, sf001):
    wh = W.Warehouse(spark, fresh_root())
    raw = sources(spark, sf001)
    # Zone 900 on every valid green trip: green ids are never inferred, so the check fails.
    raw["green_tripdata"] = raw["green_tripdata"].withColumn("PULocationID", F.lit(900))
    with pytest.raises(C.ConstraintViolation) as err:
        W.refresh(wh, raw)
    assert any("pickup_location_id" in p for p in err.value.problems)
    assert wh.published() is None


def test_rerun_gives_same_rows(spark, sf001):
    wh = W.Warehouse(spark, fresh_root())
    a = counts(W.refresh(wh, sources(spark, sf001)))
    b = counts(W.refresh(wh, sources(spark, sf001)))
    assert a == b


def test_restarted_ingest_lands_each_row_once(spark, sf001):
    wh = W.Warehouse(spark, fresh_root())
    staging = wh.new_staging()
    raw = sources(spark, sf001)
    W.ingest_sources(staging, {"green_tripdata": raw["green_tripdata"]})
    spec, staged = W.stage_source("yellow_tripdata", raw["yellow_tripdata"])
    staging.write_attempt("yellow_tripdata", spec, staged.limit(10))  # stopped before its commit
    W.ingest_sources(staging, raw)
    W.ingest_sources(staging, raw)
    from cabstar.schemas import GREEN_STAGING, YELLOW_STAGING

    assert staging.table(YELLOW_STAGING).count() == raw["yellow_tripdata"].count() + raw["yellow_tripdata_text"].count()
    assert staging.table(GREEN_STAGING).count() == raw["green_tripdata"].count()
    metrics = {r.source_table: r.rows_written for r in staging.metrics().collect()}
    assert metrics["green_tripdata"] == raw["green_tripdata"].count()


def test_incremental_month_keeps_existing_rows(spark, sf001):
    wh = W.Warehouse(spark, fresh_root())
    raw = sources(spark, sf001)
    first = {n: raw[n] for n in ("yellow_tripdata", "green_tripdata", "taxi_zone_lookup")}
    W.refresh(wh, first)
    before = wh.table("all_taxi_trips").collect()
    top = max(r.trip_id for r in before)
    final = W.append_month(wh, {"yellow_tripdata_text": raw["yellow_tripdata_text"]})
    rows = final.collect()
    old = {r.trip_id: r for r in rows if r.trip_id <= top}
    assert {r.trip_id: r for r in before} == old
    new = [r for r in rows if r.trip_id > top]
    assert new and all(r.taxi_type_id == 1 for r in new)
    assert len({r.trip_id for r in rows}) == len(rows)


def test_lookup_rules(spark, sf001):
    lookup = stage_zone_lookup(read_table(spark, sf001, "taxi_zone_lookup"))
    C.require_valid(spark, {"stg.taxi_zone_lookup": (lookup, ZONE_LOOKUP_STAGING)})
    # Made-up bad lookups: a NULL borough and a 51-character borough.
    nulls = lookup.withColumn("borough", F.when(F.col("locationid") == 1, F.lit(None)).otherwise(F.col("borough")))
    with pytest.raises(C.ConstraintViolation):
        C.require_valid(spark, {"stg.taxi_zone_lookup": (nulls, ZONE_LOOKUP_STAGING)})
    long = lookup.withColumn("borough", F.when(F.col("locationid") == 1, F.lit("x" * 51)).otherwise(F.col("borough")))
    with pytest.raises(C.ConstraintViolation):
        C.require_valid(spark, {"stg.taxi_zone_lookup": (long, ZONE_LOOKUP_STAGING)})


def test_location_dimension_rules(spark, sf001):
    from cabstar.plans.inputs import TripSources

    src = TripSources.from_folder(spark, sf001, green=())
    loc = src.dim_location()
    assert loc.count() == loc.select("location_id").distinct().count()
    assert loc.where("location_id = -1").first().borough == "Unknown"
    # The lookup's own -1 wins over the sentinel.
    own = src.staged_lookup().unionByName(
        spark.createDataFrame([(-1, "Mine", "Mine", "Mine")], "locationid int, borough string, zone string, service_zone string")
    )
    members = D.location_members(spark, own)
    assert members.where("location_id = -1").first().borough == "Mine"
    # An empty lookup still gives -1 and placeholders for yellow ids.
    empty = D.dim_location(spark, own.limit(0), [src.staged_yellow()])
    assert empty.where("location_id = -1").count() == 1
    assert empty.where("borough IS NULL").count() == empty.count() - 1


def test_rate_code_placeholder_from_dropped_row(spark):
    from cabstar.schemas import YELLOW_STAGING

    # One made-up yellow row with code 77 and no pickup time, so it is not a valid trip.
    row = [None] * len(YELLOW_STAGING.columns)
    row[YELLOW_STAGING.column_names.index("ratecodeid")] = 77.0
    yellow = spark.createDataFrame([tuple(row)], YELLOW_STAGING.struct)
    dim = D.dim_rate_code(spark, [yellow])
    assert dim.where("rate_code_id = 77").first().rate_code_name == "Unknown Rate Code"
    assert dim.count() == 8


def test_declared_columns(spark):
    cols = W.declared_columns(spark)
    assert cols.count() == 19 + 21 + 4 + 8 + 4 + 2 + 2 + 3 + 2 + 25
    trip_id = cols.where("table_name = 'dwh.all_taxi_trips' AND column_name = 'trip_id'").first()
    assert (trip_id.data_type, trip_id.not_null, trip_id.position) == ("BIGINT", True, 1)
    assert cols.where("table_name LIKE 'stg.%' AND table_name != 'stg.taxi_zone_lookup' AND not_null").count() == 0


def test_orphan_report_lists_values(spark, sf001):
    from cabstar.plans.inputs import TripSources
    from cabstar.plans.model import star_dimensions

    src = TripSources.from_folder(spark, sf001)
    dims = star_dimensions(spark, src)
    # Made-up fact keys: unseeded vendors 6 and 7, payment type 0, zone 900, and NULLs.
    rows = [(6, 1, 1, 148, 236, 1), (6, 1, 1, 148, 236, 1), (7, 2, 0, 900, 236, 1), (None, 1, 1, None, 236, None)]
    fact = spark.createDataFrame(
        rows, "vendor_id int, taxi_type_id int, payment_type int, pickup_location_id int, dropoff_location_id int, rate_code_id int"
    )
    got = {r.fk_column: (r.orphan_rows, r.orphan_values) for r in C.orphan_report(spark, fact, dims).collect()}
    assert got["vendor_id"] == (3, [6, 7])
    assert got["payment_type"] == (1, [0])
    assert got["pickup_location_id"] == (1, [900])
    assert got["dropoff_location_id"] == (0, [])
    assert got["rate_code_id"] == (0, [])
    assert got["taxi_type_id"] == (0, [])


def test_ingest_files_routes_by_name(spark, sf001):
    root = fresh_root()
    text = read_table(spark, sf001, "yellow_tripdata_text")
    csv_path = f"{root}/in/yellow_2023_12.csv"
    text.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).option(
        "ignoreLeadingWhiteSpace", False
    ).csv(csv_path)
    wh = W.Warehouse(spark, root)
    staging = wh.new_staging()
    records = W.ingest_files(staging, {"yellow_tripdata": f"{sf001}/yellow_tripdata.parquet", "yellow_tripdata_text": csv_path})
    assert {r.source_table: r.rows_written for r in records} == {
        "yellow_tripdata": read_table(spark, sf001, "yellow_tripdata").count(),
        "yellow_tripdata_text": text.count(),
    }
    with pytest.raises(ValueError):
        W.ingest_files(wh.new_staging(), {"green_tripdata": f"{root}/in/green.json"})


def test_refresh_stores_no_second_copy_of_the_trips(spark, sf001):
    from cabstar.plans import jobs
    from cabstar.session import work_root

    numbered = os.path.join(work_root(spark), "cabstar", "numbered_rows")
    before = os.listdir(numbered) if os.path.isdir(numbered) else []
    jobs.refresh_warehouse(spark, sf001)
    assert (os.listdir(numbered) if os.path.isdir(numbered) else []) == before
