import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabstar.schemas import GREEN_STAGING, YELLOW_STAGING
from cabstar.sources import files
from cabstar.sources.staging import SchemaMismatch, stage_file_rows, stage_green, stage_yellow, stage_zone_lookup

YELLOW_TEXT_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]


def text_row(**over):
    base = dict(zip(YELLOW_TEXT_COLUMNS, [
        "2", "2023-12-05 13:04:11", "2023-12-05 13:20:00", "1.0", "2.50", "1", "N", "148", "236", "1",
        "12.50", "1.0", "0.5", "2.00", "0", "1.0", "17.00", "2.5", "0",
    ]))
    base.update(over)
    return tuple(base[c] for c in YELLOW_TEXT_COLUMNS)


def text_frame(spark, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in YELLOW_TEXT_COLUMNS))


def test_text_values_parse_as_written(spark):
    r = stage_yellow(text_frame(spark, text_row(VendorID="2.0"))).first()
    assert r.vendorid == 2 and r.fare_amount == 12.5
    assert r.tpep_pickup_datetime == dt.datetime(2023, 12, 5, 13, 4, 11)


@pytest.mark.parametrize(
    "token",
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null".split("|"),
)
def test_missing_spellings_become_null(spark, token):
    r = stage_yellow(text_frame(spark, text_row(payment_type=token, store_and_fwd_flag=token, trip_distance=token))).first()
    assert r.payment_type is None and r.store_and_fwd_flag is None and r.trip_distance is None


def test_flag_text_is_kept_exactly(spark):
    r = stage_yellow(text_frame(spark, text_row(store_and_fwd_flag="Y "))).first()
    assert r.store_and_fwd_flag == "Y "


def test_unparseable_value_fails(spark):
    with pytest.raises(PySparkException):
        stage_yellow(text_frame(spark, text_row(fare_amount="twelve"))).collect()


def test_unknown_column_fails(spark):
    df = text_frame(spark, text_row()).withColumn("surprise", F.lit("x"))
    with pytest.raises(SchemaMismatch):
        stage_yellow(df)


def test_columns_matched_by_name_not_position(spark):
    df = text_frame(spark, text_row())
    shuffled = df.select(*reversed(df.columns))
    assert stage_yellow(shuffled).first() == stage_yellow(df).first()


def test_green_fills_airport_fee_and_rounds_ehail_fee(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/green_tripdata.parquet")
    staged = stage_green(raw.limit(3).withColumn("ehail_fee", F.lit(2.675)))
    assert staged.columns == GREEN_STAGING.column_names
    rows = staged.collect()
    assert all(r.airport_fee is None for r in rows)
    assert all(r.ehail_fee == decimal.Decimal("2.68") for r in rows)
    tie = stage_green(raw.limit(1).withColumn("ehail_fee", F.lit(0.125))).first()
    assert tie.ehail_fee == decimal.Decimal("0.13")


def test_ehail_fee_overflow_fails(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/green_tripdata.parquet").limit(1).withColumn("ehail_fee", F.lit(1000000.0))
    with pytest.raises(PySparkException):
        stage_green(raw).collect()


def test_yellow_counts_match_sources(spark, sf001):
    y = spark.read.parquet(f"{sf001}/yellow_tripdata.parquet")
    t = spark.read.parquet(f"{sf001}/yellow_tripdata_text.parquet")
    staged = stage_yellow(y, t)
    assert staged.columns == YELLOW_STAGING.column_names
    assert staged.count() == y.count() + t.count()
    # NaN never survives staging.
    assert staged.where(F.isnan("trip_distance") | F.isnan("total_amount")).count() == 0


def test_zone_lookup_keeps_text_and_cuts_trailing_spaces(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_zone_lookup.parquet")
    staged = stage_zone_lookup(raw)
    assert staged.where(F.length("zone") > 100).count() == 0
    assert staged.where(F.col("borough") == "N/A").count() == raw.where(F.col("Borough") == "N/A").count()
    assert staged.where(F.col("borough") == "Riverton ").count() > 0


@pytest.mark.parametrize(
    "name,expected",
    [("a.csv", "csv"), ("a.csv.gz", "csv"), ("a.csv.parquet", "csv"), ("a.parquet", "parquet"),
     ("a.parquet?sig=x", "parquet"), ("a.json", None), ("a.CSV", None), ("a.PARQUET", None)],
)
def test_format_by_name(name, expected):
    assert files.file_format(name) == expected


def test_scan_by_format_rejects_unknown(spark):
    with pytest.raises(ValueError):
        files.scan_by_format(spark, "/nowhere/a.json")


def test_route_source_files(spark, sf01):
    manifest = spark.read.parquet(f"{sf01}/source_files.parquet")
    routed = files.route_source_files(manifest)
    assert routed.count() == manifest.count()
    for r in routed.collect():
        assert r.format == (files.file_format(r.file_name) or "unsupported")
        assert r.file_name == r.file_name.strip() and "/" not in r.file_name


def test_stage_file_rows_rejects_unknown_column_in_typed_source(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/yellow_tripdata.parquet").withColumn("extra_col", F.lit(1))
    with pytest.raises(SchemaMismatch):
        stage_file_rows(raw, YELLOW_STAGING)
