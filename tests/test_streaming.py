import tempfile

from pyspark.sql import functions as F

from cabstar.operators.trips import GREEN, YELLOW
from cabstar.plans.inputs import TripSources, read_table
from cabstar.streaming import trips as S


def landing(spark, sf001, parts=3):
    """A landing folder per feed holding the test table split into several files."""
    root = tempfile.mkdtemp(prefix="cabstar-landing-")
    out = {}
    for name, feed in (("yellow_tripdata", YELLOW), ("green_tripdata", GREEN)):
        read_table(spark, sf001, name).repartition(parts).write.parquet(f"{root}/{name}")
        out[name] = (f"{root}/{name}", feed)
    return root, out


def test_stream_fact_matches_batch_and_survives_restart(spark, sf001):
    root, sources = landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="cabstar-stream-")
    first = S.stream_fact(spark, sources, work).count()
    again = S.stream_fact(spark, sources, work)  # restart over the same input: nothing doubles
    src = TripSources.from_folder(spark, sf001, yellow=("yellow_tripdata",), lookup=False)
    assert first == again.count() == src.trip_rows().count()
    assert again.select("trip_id").distinct().count() == first
    assert again.where(F.col("trip_id") <= 0).count() == 0


def test_stream_staging_exactly_once(spark, sf001):
    root, sources = landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="cabstar-stream-")
    S.stage_files(spark, sources, work)
    folders = S.stage_files(spark, sources, work)
    from cabstar.schemas import GREEN_STAGING, YELLOW_STAGING

    y = S.read_sinks(spark, folders[YELLOW_STAGING.qualified_name], YELLOW_STAGING).count()
    g = S.read_sinks(spark, folders[GREEN_STAGING.qualified_name], GREEN_STAGING).count()
    assert y == read_table(spark, sf001, "yellow_tripdata").count()
    assert g == read_table(spark, sf001, "green_tripdata").count()


def test_hourly_counts_match_batch(spark, sf001):
    root, sources = landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="cabstar-stream-")
    streamed = S.stream_hourly_counts(spark, sources, work)
    trips = TripSources.from_folder(spark, sf001, yellow=("yellow_tripdata",), lookup=False).trip_rows()
    batch = trips.groupBy(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("window_start"), "taxi_type_id").count()
    got = {(r.window_start, r.taxi_type_id): r.trips for r in streamed.collect()}
    want = {(r.window_start, r.taxi_type_id): r["count"] for r in batch.collect()}
    assert got == want


def test_late_trips_are_set_aside(spark, sf001):
    root = tempfile.mkdtemp(prefix="cabstar-landing-")
    trips = read_table(spark, sf001, "yellow_tripdata")
    # Two arrivals: the later file holds trips from hours before the first file's latest pickup.
    early = trips.where("tpep_pickup_datetime >= '2024-01-10'")
    late = trips.where("tpep_pickup_datetime < '2024-01-05'")
    early.write.parquet(f"{root}/yellow/a")
    work = tempfile.mkdtemp(prefix="cabstar-stream-")
    sources = {"yellow": (f"{root}/yellow/*", YELLOW)}
    S.stream_late_counts(spark, sources, work, lateness_minutes=60)
    late.write.parquet(f"{root}/yellow/b")
    result = S.stream_late_counts(spark, sources, work, lateness_minutes=60)
    totals = result.agg(F.sum("trips"), F.sum("late_trips")).first()
    from cabstar.operators.trips import valid_trips
    from cabstar.sources.staging import stage_yellow

    valid = valid_trips(stage_yellow(early.unionByName(late)), YELLOW).count()
    assert totals[1] > 0 and totals[0] + totals[1] == valid
