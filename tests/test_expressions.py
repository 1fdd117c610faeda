import datetime as dt

from pyspark.sql import functions as F

from cabstar.functions import expressions as E
from cabstar.operators import dimensions as D


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


def test_rate_code_rounds_half_to_even(spark):
    got = [one(spark, E.round_half_even_int, v, "double") for v in (2.5, 3.5, 2.7, -1.5, 99.0, None)]
    assert got == [2, 4, 3, -2, 99, None]


def test_flag_true_only_for_exact_y(spark):
    got = [one(spark, E.flag_to_boolean, v, "string") for v in ("Y", "N", "y", "Y ", None)]
    assert got == [True, False, False, False, False]


def test_unknown_key(spark):
    assert one(spark, E.key_or_unknown, None, "int") == -1
    assert one(spark, E.key_or_unknown, 7, "int") == 7


def test_nan_becomes_null(spark):
    assert one(spark, E.nan_to_null, float("nan"), "double") is None
    assert one(spark, E.nan_to_null, 1.5, "double") == 1.5


def test_minutes_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(E.minutes_between("a", "b")).first()[0] == 120.0
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_calendar_facts(spark):
    cal = D.dim_date(spark)
    assert cal.count() == 4018
    assert cal.where("is_weekend").count() == 1148
    assert cal.where("week_of_year = 53").count() == 14
    rows = {r.date: r for r in cal.where(F.col("date").isin(
        dt.date(2020, 1, 1), dt.date(2021, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 6),
        dt.date(2024, 2, 29), dt.date(2024, 12, 30), dt.date(2030, 12, 31))).collect()}
    assert (rows[dt.date(2020, 1, 1)].date_id, rows[dt.date(2020, 1, 1)].day_of_week) == (20200101, "Wednesday")
    assert (rows[dt.date(2021, 1, 3)].day_of_week, rows[dt.date(2021, 1, 3)].week_of_year) == ("Sunday   ", 53)
    assert rows[dt.date(2021, 1, 3)].is_weekend and rows[dt.date(2021, 1, 3)].year == 2021
    assert rows[dt.date(2024, 1, 6)].day_of_week == "Saturday " and rows[dt.date(2024, 1, 6)].is_weekend
    assert rows[dt.date(2024, 2, 29)].week_of_year == 9
    assert rows[dt.date(2024, 12, 30)].week_of_year == 1
    assert rows[dt.date(2030, 12, 31)].day_of_week == "Tuesday  "


def test_seeded_dimensions(spark):
    assert sorted(map(tuple, D.dim_vendor(spark).collect())) == sorted(D.VENDOR_SEED)
    assert sorted(map(tuple, D.dim_payment_type(spark).collect())) == sorted(D.PAYMENT_TYPE_SEED)
    assert sorted(map(tuple, D.dim_taxi_type(spark).collect())) == sorted(D.TAXI_TYPE_SEED)
