import datetime as dt

from pyspark.sql import functions as F

from cabstar.operators.keys import number_rows
from cabstar.operators.trips import GREEN, YELLOW, classified_trips, valid_trips
from cabstar.plans.inputs import TripSources, build_fact
from cabstar.schemas import FACT_TRIPS, YELLOW_STAGING
from cabstar.sources.staging import stage_yellow

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def staged_rows(spark, *changes):
    """Staged yellow rows: one valid trip per entry, with the given columns changed."""
    base = dict(
        vendorid=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10), passenger_count=1.0,
        trip_distance=2.0, ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=148, dolocationid=236, payment_type=1,
        fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=1.0,
        total_amount=12.5, congestion_surcharge=2.5, airport_fee=0.0,
    )
    rows = []
    for ch in changes:
        r = dict(base)
        r.update(ch)
        rows.append(tuple(r[c] for c in YELLOW_STAGING.column_names))
    return spark.createDataFrame(rows, YELLOW_STAGING.struct)


def test_validity_rules(spark):
    cases = [
        ({}, "valid"),
        ({"tpep_pickup_datetime": None}, "missing_time"),
        ({"tpep_dropoff_datetime": T0}, "time_order"),
        ({"tpep_dropoff_datetime": T0 - dt.timedelta(minutes=1)}, "time_order"),
        ({"tpep_dropoff_datetime": T0 + dt.timedelta(microseconds=1)}, "valid"),
        ({"trip_distance": -0.01}, "distance"),
        ({"trip_distance": None}, "distance"),
        ({"trip_distance": float("nan")}, "distance"),
        ({"total_amount": -0.01}, "total"),
        ({"total_amount": float("nan")}, "total"),
        ({"trip_distance": 0.0, "total_amount": 0.0, "fare_amount": -5.0, "passenger_count": None}, "valid"),
        ({"tpep_pickup_datetime": dt.datetime(2009, 1, 1, 8)}, "valid"),
    ]
    df = staged_rows(spark, *[c for c, _ in cases])
    got = [r.reason for r in classified_trips(df, YELLOW).collect()]
    assert got == [want for _, want in cases]
    assert valid_trips(df, YELLOW).count() == sum(1 for _, w in cases if w == "valid")


def test_null_keys_become_unknown_and_codes_round(spark):
    df = staged_rows(
        spark,
        {"vendorid": None, "pulocationid": None, "dolocationid": None, "payment_type": None, "ratecodeid": None},
        {"ratecodeid": 2.5, "store_and_fwd_flag": "Y"},
        {"ratecodeid": 3.5, "store_and_fwd_flag": "y"},
    )
    rows = valid_trips(df, YELLOW).collect()
    assert (rows[0].vendor_id, rows[0].pickup_location_id, rows[0].dropoff_location_id, rows[0].payment_type, rows[0].rate_code_id) == (
        -1, -1, -1, -1, -1)
    assert (rows[1].rate_code_id, rows[1].store_and_fwd_flag) == (2, True)
    assert (rows[2].rate_code_id, rows[2].store_and_fwd_flag) == (4, False)
    assert rows[0].trip_type is None and rows[0].ehail_fee is None


def test_identical_rows_get_different_ids(spark):
    df = staged_rows(spark, {}, {}, {})
    numbered = number_rows([valid_trips(df, YELLOW)])
    ids = sorted(r.trip_id for r in numbered.collect())
    assert ids == [1, 2, 3]


def test_numbering_is_dense_and_yellow_first_under_any_partitioning(spark, sf001):
    src = TripSources.from_folder(spark, sf001, lookup=False)
    for parts in (1, 3, 17):
        yellow = src.staged_yellow().repartition(parts)
        green = src.staged_green().repartition(parts)
        fact = build_fact(yellow, green, "2024-02-01 00:00:00")
        n = fact.count()
        stats = fact.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id")).first()
        assert tuple(stats) == (1, n, n)
        top_yellow = fact.where("taxi_type_id = 1").agg(F.max("trip_id")).first()[0]
        low_green = fact.where("taxi_type_id = 2").agg(F.min("trip_id")).first()[0]
        assert top_yellow < low_green


def test_fact_columns_and_load_time(spark, sf001):
    fact = TripSources.from_folder(spark, sf001, lookup=False).fact()
    assert fact.columns == FACT_TRIPS.column_names
    stamps = fact.select("created_at", "updated_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0].created_at == stamps[0].updated_at


def test_fact_plus_rejected_equals_staged(spark, sf001):
    src = TripSources.from_folder(spark, sf001, lookup=False)
    staged = src.staged_yellow().count() + src.staged_green().count()
    valid = src.trip_rows().count()
    rejected = classified_trips(src.staged_yellow(), YELLOW).where("reason != 'valid'").count() + classified_trips(
        src.staged_green(), GREEN).where("reason != 'valid'").count()
    assert valid + rejected == staged


def test_fact_plan_has_no_python_and_no_single_partition_window(spark, sf001):
    fact = TripSources.from_folder(spark, sf001, lookup=False).fact()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "PushedFilters" in plan


def test_text_and_typed_yellow_stage_alike(spark, sf001):
    t = spark.read.parquet(f"{sf001}/yellow_tripdata_text.parquet")
    assert stage_yellow(t).count() == t.count()


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from cabstar.plans import reports

    def run():
        src = TripSources.from_folder(spark, sf001, lookup=False)
        hourly = sorted(map(tuple, reports.hourly_profile_report(src.trip_rows()).collect()))
        first = src.staged_yellow().agg(F.min("tpep_pickup_datetime"), F.max("tpep_dropoff_datetime")).first()
        return hourly, tuple(first)

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert run() == base
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_numbering_survives_a_change_of_cluster_parallelism(spark, sf001):
    src = TripSources.from_folder(spark, sf001, lookup=False)
    fact = build_fact(src.staged_yellow(), src.staged_green(), "2024-02-01 00:00:00")
    # Executors joining or leaving change the default parallelism Spark sizes file splits by.
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        n = fact.count()
        stats = fact.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id")).first()
        assert tuple(stats) == (1, n, n)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_ids_do_not_depend_on_file_splits(spark, sf001):
    fact = TripSources.from_folder(spark, sf001, lookup=False).fact()
    n = fact.count()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        ids = sorted(r.trip_id for r in fact.select("trip_id").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert n > 0 and ids == list(range(1, n + 1))
