"""Each report against its reference SQL, run by DuckDB over the same raw tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from cabstar.plans import demand, jobs, model, quality, reports
from cabstar.plans.reference_sql import available, reference_sql


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, sf01, name):
    job = next(getattr(m, name) for m in (reports, demand, quality, model, jobs) if hasattr(m, name))
    got_df = job(spark, sf01)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    con = duckdb.connect()
    for f in os.listdir(sf01):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf01}/{f}')")
    res = con.execute(reference_sql(name))
    assert [d[0] for d in res.description] == got_df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


def test_duration_quantiles_within_one_percent(spark, sf01):
    from pyspark.sql import functions as F

    from cabstar.functions.expressions import minutes_between
    from cabstar.plans.inputs import TripSources

    trips = TripSources.from_folder(spark, sf01, lookup=False).trip_rows()
    approx = {r.taxi_type_id: r for r in reports.duration_quantiles_report(trips).collect()}
    minutes = trips.select("taxi_type_id", minutes_between("pickup_datetime", "dropoff_datetime").alias("m"))
    for t in approx:
        values = sorted(r.m for r in minutes.where(F.col("taxi_type_id") == t).collect())
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[math.ceil(q * n - 1e-9) - 1]
            assert abs(getattr(approx[t], col) - exact) <= 0.01 * exact + 1e-9
        assert approx[t].trips == n


def test_distinct_routes_within_five_percent(spark, sf01):
    from pyspark.sql import functions as F

    from cabstar.plans.inputs import TripSources

    src = TripSources.from_folder(spark, sf01)
    est = {r.pickup_borough: r.distinct_routes_estimate for r in reports.distinct_routes_report(src.trip_rows(), src.location_members()).collect()}
    members = src.location_members().select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"))
    exact = (
        src.trip_rows().join(members, "pickup_location_id", "left")
        .groupBy("pickup_borough").agg(F.countDistinct("pickup_location_id", "dropoff_location_id").alias("n")).collect()
    )
    for r in exact:
        assert abs(est[r.pickup_borough] - r.n) <= 0.05 * r.n
