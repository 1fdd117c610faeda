"""Loads that must not lose, mix or misread rows."""

import os
import tempfile

import pytest

from cabstar.operators.trips import YELLOW
from cabstar.plans import jobs, model
from cabstar.plans import warehouse as W
from cabstar.schemas import YELLOW_STAGING
from cabstar.sources import files
from cabstar.sources.staging import stage_file_rows
from cabstar.streaming import trips as S


def test_staging_jobs_keep_each_others_tables(spark, sf001):
    n = jobs.stage_yellow_trips(spark, sf001).count()
    jobs.stage_green_trips(spark, sf001)
    assert n > 0 and spark.table("stg.yellow_tripdata").count() == n


def test_publishing_on_an_outdated_version_fails(spark, sf001):
    root = tempfile.mkdtemp(prefix="cabstar-two-writers-")
    one, raw = W.Warehouse(spark, root), jobs.raw_sources(spark, sf001)
    W.refresh(one, raw)
    folders = one.published()
    other = W.Warehouse(spark, root)
    check = other.check

    def slow_check(*args, **kw):
        W.refresh(one, raw)
        return check(*args, **kw)

    other.check = slow_check
    with pytest.raises(RuntimeError, match="was published while"):
        other.publish({}, keep=folders)
    assert W.Warehouse(spark, root).published() == one.published()


def test_versions_are_ordered_by_count_not_by_clock(spark, sf001, monkeypatch):
    wh, raw = W.Warehouse(spark, tempfile.mkdtemp(prefix="cabstar-clock-")), jobs.raw_sources(spark, sf001)
    W.refresh(wh, raw)
    first, real = wh.published(), W.run_id
    monkeypatch.setattr(W, "run_id", lambda: "19990101T000000_" + real()[-8:])
    W.refresh(wh, raw)
    newest = W.Warehouse(spark, wh.root).published()
    assert newest != first and newest == wh.published()


def test_csv_files_are_matched_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="cabstar-csv-")
    for name, text in {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n4,3\n", "c d.csv": "x\n5\n"}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    rows = files.scan_csv(spark, folder).collect()
    assert sorted((r.x, r.y) for r in rows) == [("1", "2"), ("3", "4"), ("5", None)]


@pytest.mark.parametrize("bad", [{"fare_amount": "twelve"}, {"pulocationid": "99999999999"}])
def test_bad_values_fail_without_ansi_casts(spark, bad):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        raw = spark.createDataFrame([bad], ", ".join(f"{c} string" for c in bad))
        with pytest.raises(Exception, match="not a value of type"):
            stage_file_rows(raw, YELLOW_STAGING, text=True).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_a_file_much_older_than_the_newest_is_streamed(spark, sf001):
    folder, work = tempfile.mkdtemp(prefix="cabstar-landing-"), tempfile.mkdtemp(prefix="cabstar-stream-")
    rows = spark.read.parquet(f"{sf001}/yellow_tripdata.parquet").limit(20).coalesce(1)
    rows.write.mode("append").parquet(folder)
    sources = {"yellow": (folder, YELLOW)}
    S.stage_files(spark, sources, work)
    known = set(os.listdir(folder))
    rows.write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - known:
        os.utime(os.path.join(folder, name), (1_000_000_000, 1_000_000_000))
    folders = S.stage_files(spark, sources, work)
    assert S.read_sinks(spark, folders[YELLOW_STAGING.qualified_name], YELLOW_STAGING).count() == 40


def test_given_keys_replace_the_default_selection(spark, sf001):
    green = model.trips_by_keys(spark, sf001, taxi_type_id=2)
    fact = model.build_fact_trips(spark, sf001)
    assert green.count() == fact.where("taxi_type_id = 2").count() > 0
    assert spark.table("dwh.all_taxi_trips").count() == fact.count()


def test_preview_gives_the_first_rows_of_the_first_file(spark):
    folder = tempfile.mkdtemp(prefix="cabstar-preview-") + "/t"
    spark.range(0, 1000, numPartitions=5).write.parquet(folder)
    assert [r.id for r in files.preview(spark.read.parquet(folder), 3).collect()] == [0, 1, 2]


def test_clustered_reads_join_up_and_skip_other_days(spark, sf001):
    early = jobs.clustered_reads(spark, sf001, start="00:00:00", end="10:00:00")
    late = jobs.clustered_reads(spark, sf001, start="10:00:00", end="24:00:00")
    day = model.build_fact_trips(spark, sf001).where("pickup_datetime >= '2024-01-15' AND pickup_datetime < '2024-01-20'")
    assert early.count() + late.count() == day.count() > 0
    assert "PartitionFilters: [isnotnull(pickup_date" in early._jdf.queryExecution().toString()
