"""Landed trip files: accepted or rejected whole, and never loaded twice. All files here are made up for the test."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from cabstar.plans import warehouse as W
from cabstar.schemas import GREEN_STAGING, YELLOW_STAGING

FILES = [
    (1, "yellow_tripdata", 'Total_Amount,VENDORID,store_and_fwd_flag\r\n"12.35",2.0,"Y "\r\n\r\n3.1\r\n'),
    (2, "green_tripdata", "trip_type,lpep_pickup_datetime,ehail_fee,total_amount\n1,2024-02-01 10:00:00,2.675,N/A"),
    (3, "yellow_tripdata", "total_amount\n5\ntwelve\n"),
    (4, "yellow_tripdata", "total_amount,colour\n5,red\n"),
    (5, "yellow_tripdata", "total_amount,TOTAL_AMOUNT\n5,5\n"),
    (6, "yellow_tripdata", "total_amount\n5,6\n"),
    (7, "yellow_tripdata", ""),
    (8, "taxi_zone_lookup", "locationid\n1\n"),
    (9, "yellow_tripdata", "total_amount,vendorid\n"),
    (10, "yellow_tripdata", "vendorid\n99999999999\n"),
]
LOADED = {
    1: (2, 34, Decimal("15.45")),  # 19 columns: the first row has three values, the second one
    2: (1, 18, Decimal("0.00")),  # 21 columns, three values
    9: (0, 0, Decimal("0.00")),
}


@pytest.fixture
def staging(spark):
    return W.StagingArea(spark, tempfile.mkdtemp(prefix="cabstar-landed-") + "/run", new=True)


def _frame(spark, files):
    return spark.createDataFrame(files, "file_id bigint, target_table string, content string")


def test_each_file_is_loaded_or_rejected_whole(spark, staging):
    report = {r.file_id: r for r in W.load_landed(staging, _frame(spark, FILES)).collect()}
    assert sorted(report) == [f[0] for f in FILES]
    for file_id, r in report.items():
        want = LOADED.get(file_id)
        assert (r.status, r.rows_loaded, r.null_values, r.revenue) == (("loaded", *want) if want else ("rejected", 0, 0, Decimal("0.00"))), r
    yellow = {(r.vendorid, r.store_and_fwd_flag, r.total_amount) for r in staging.table(YELLOW_STAGING).collect()}
    assert yellow == {(2, "Y ", 12.35), (None, None, 3.1)}
    green = staging.table(GREEN_STAGING).collect()
    assert [(r.trip_type, r.lpep_pickup_datetime, r.ehail_fee, r.total_amount) for r in green] == [(1, dt.datetime(2024, 2, 1, 10), Decimal("2.68"), None)]


def test_loading_again_adds_only_new_files(spark, staging):
    W.load_landed(staging, _frame(spark, FILES[:3]))
    again = W.StagingArea(spark, staging.folder)  # as another process would find it
    report = W.load_landed(again, _frame(spark, [*FILES[:3], FILES[1], (11, "yellow_tripdata", "total_amount\n7\n")]))
    assert sorted(r.file_id for r in report.collect()) == [1, 2, 3, 11]
    assert again.table(YELLOW_STAGING).count() == 3 and again.table(GREEN_STAGING).count() == 1


def test_a_stop_before_the_commit_loads_nothing(spark, staging, monkeypatch):
    def stop(records):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(staging, "commit_together", stop)
        W.load_landed(staging, _frame(spark, FILES))
    assert staging.table(YELLOW_STAGING).count() == 0
    W.load_landed(staging, _frame(spark, FILES))
    assert staging.table(YELLOW_STAGING).count() == 2
