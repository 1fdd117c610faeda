"""Streaming jobs over a folder of raw tables.

Each raw trip table of ``folder`` is treated as a source of arriving files: either a folder
``<table>/`` that files land in, or the single file ``<table>.parquet``. Checkpoints and
sinks of a job and source folder keep their place under the session's shared work folder, so a
job that runs again goes on where it stopped. Jobs run until all available input is processed
(``availableNow``) and return the result as a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators.trips import GREEN, YELLOW
from cabstar.plans.inputs import TripSources
from cabstar.schemas import GREEN_STAGING, STAGING, YELLOW_STAGING
from cabstar.session import work_root
from cabstar.streaming import trips as S
from cabstar.streaming.arrivals import stream_late_arrivals, stream_restated_days

TRIP_SOURCES = {"yellow_tripdata": YELLOW, "yellow_tripdata_text": YELLOW, "green_tripdata": GREEN}


def progress_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` keeps its progress and results for the files of ``folder``."""
    return f"{work_root(spark)}/cabstar/{job}/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def arriving_files(spark: SparkSession, folder: str, table: str) -> str:
    """The file pattern of a raw table: its landing folder, or its single Parquet file."""
    base = f"{folder.rstrip('/')}/{table}"
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return base
    # A glob that matches exactly "<table>.parquet" (a plain file path cannot be streamed).
    return f"{base}.parque[t]"


def trip_sources(spark: SparkSession, folder: str) -> dict[str, tuple[str, object]]:
    return {name: (arriving_files(spark, folder, name), feed) for name, feed in TRIP_SOURCES.items()}


def stream_stage_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage arriving trip files exactly once; rows per staging table afterwards."""
    root = progress_dir(spark, "stream_staging", folder)
    folders = S.stage_files(spark, trip_sources(spark, folder), root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING}")
    out = None
    for spec in (YELLOW_STAGING, GREEN_STAGING):
        sinks = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in folders[spec.qualified_name])
        spark.sql(f"CREATE OR REPLACE VIEW {spec.qualified_name} AS {sinks}")
        rows = S.read_sinks(spark, folders[spec.qualified_name], spec).select(F.lit(spec.qualified_name).alias("table_name"))
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def stream_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid trips to the fact as files arrive; the fact rows once input is drained."""
    return S.stream_fact(spark, trip_sources(spark, folder), progress_dir(spark, "stream_fact", folder))


def stream_hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trip counts and revenue per taxi type, late trips included."""
    return S.stream_hourly_counts(spark, trip_sources(spark, folder), progress_dir(spark, "stream_hourly", folder))


def stream_late_trip_counts(spark: SparkSession, folder: str, lateness_minutes: int = 480) -> DataFrame:
    """Hourly counts of delivered trips; those that land after their hour has closed are set aside.

    Vehicles deliver every six hours, so by default an hour stays open for eight.
    """
    return stream_late_arrivals(spark, arriving_files(spark, folder, "trip_arrivals"), progress_dir(spark, "stream_late_arrivals", folder), lateness_minutes)


def restate_days_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's trips and revenue after every delivery that brought new trips for it."""
    return stream_restated_days(spark, arriving_files(spark, folder, "trip_arrivals"), progress_dir(spark, "restate_days", folder))


def stream_trips_with_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving valid trips with pickup and dropoff borough and zone."""
    locations = TripSources.from_folder(spark, folder, green=()).dim_location().checkpoint()
    return S.stream_with_zones(spark, trip_sources(spark, folder), locations, progress_dir(spark, "stream_zones", folder))
