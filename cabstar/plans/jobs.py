"""Warehouse jobs over a folder of raw tables.

Each job takes ``(spark, folder)``: ``folder`` holds the raw tables (see
:mod:`cabstar.plans.inputs`). Jobs that write put their warehouse under a fresh folder
inside the session's shared work folder (``spark.checkpoint.dir``); to maintain a lasting
warehouse call :func:`cabstar.plans.warehouse.refresh` with your own root instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.expressions import money_sum, ntz_literal
from cabstar.operators import access
from cabstar.operators import constraints as C
from cabstar.plans import versions
from cabstar.plans import warehouse as W
from cabstar.plans.inputs import GREEN_SOURCES, LOOKUP_SOURCE, TripSources, YELLOW_SOURCES, read_table
from cabstar.plans.model import denormalize, star_dimensions
from cabstar.schemas import (
    FACT_TRIPS,
    TableSpec,
    GREEN_STAGING,
    WAREHOUSE_TABLES,
    YELLOW_STAGING,
    ZONE_LOOKUP_STAGING,
)
from cabstar.plans.published import ALL_SOURCES, published_parts, published_trips, raw_sources
from cabstar.plans.reissues import replace_reissued, trips_with_files
from cabstar.plans.stored_trips import read_parts, trips_reaching
from cabstar.session import new_run_dir


def new_warehouse(spark: SparkSession, job: str) -> W.Warehouse:
    return W.Warehouse(spark, new_run_dir(spark, job))


# -- staging --------------------------------------------------------------------------


def _stage(spark: SparkSession, folder: str, names, spec) -> DataFrame:
    wh = new_warehouse(spark, "staging")
    wh.ensure_namespaces()
    staging = wh.new_staging()
    W.ingest_sources(staging, raw_sources(spark, folder, names))
    staging.publish()
    return spark.table(spec.qualified_name)


def stage_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the yellow Parquet feed and the yellow text file into ``stg.yellow_tripdata``."""
    return _stage(spark, folder, YELLOW_SOURCES, YELLOW_STAGING)


def stage_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the green feed into ``stg.green_tripdata``, NULL-filling its airport fee."""
    return _stage(spark, folder, GREEN_SOURCES, GREEN_STAGING)


def stage_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the zone lookup into ``stg.taxi_zone_lookup`` after its key and text checks."""
    return _stage(spark, folder, (LOOKUP_SOURCE,), ZONE_LOOKUP_STAGING)


def load_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed trip files to staging, each by its own header; one report row per file."""
    wh = new_warehouse(spark, "landed_files")
    wh.ensure_namespaces()
    staging = wh.new_staging()
    report = W.load_landed(staging, read_table(spark, folder, "landed_files"))
    staging.publish()
    return report


def ingest_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row per staging load: rows counted during the write and wall time."""
    wh = new_warehouse(spark, "ingest")
    wh.ensure_namespaces()
    staging = wh.new_staging()
    W.ingest_sources(staging, raw_sources(spark, folder))
    staging.publish()
    return staging.metrics()


# -- warehouse ------------------------------------------------------------------------


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the raw tables; returns the row count of each published table."""
    return W.refresh(new_warehouse(spark, "refresh"), raw_sources(spark, folder))


def load_month_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a warehouse from the yellow Parquet feed, green and zones, then append the
    yellow text file as a further month; returns the fact's final rows."""
    wh = new_warehouse(spark, "incremental")
    first = ("yellow_tripdata", *GREEN_SOURCES, LOOKUP_SOURCE)
    W.refresh(wh, raw_sources(spark, folder, first))
    return W.append_month(wh, raw_sources(spark, folder, ("yellow_tripdata_text",)))


def trips_on_the_road(
    spark: SparkSession, folder: str, start: str = "2024-01-15 08:00:00", end: str = "2024-01-15 09:00:00"
) -> DataFrame:
    """Published trips that were under way at any moment between two wall-clock times; days that hold none are not read."""
    under_way = (F.col("pickup_datetime") < ntz_literal(end)) & (F.col("dropoff_datetime") > ntz_literal(start))
    return trips_reaching(spark, published_parts(spark, folder), start, end, under_way).select(*FACT_TRIPS.column_names)


def _with_landed_files(spark: SparkSession, folder: str, job: str) -> W.Warehouse:
    wh = new_warehouse(spark, job)
    W.refresh(wh, raw_sources(spark, folder))
    replace_reissued(wh, read_table(spark, folder, "landed_files"))
    return wh


def replace_reissued_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw tables, take up all landed files, and return the fact with the file that brought each trip."""
    return trips_with_files(_with_landed_files(spark, folder, "reissued"))


def compact_published_fact(spark: SparkSession, folder: str, file_bytes: int = versions.FILE_BYTES) -> DataFrame:
    """Publish the fact with all landed files anew in few files; returns its trips and the file that holds each."""
    return versions.compact(_with_landed_files(spark, folder, "compacted"), file_bytes)


def compare_fact_versions(spark: SparkSession, folder: str, until: str = "2024-02-20 00:00:00") -> DataFrame:
    """What the files landed from a time on added to the published fact and removed from it."""
    wh = new_warehouse(spark, "compared")
    W.refresh(wh, raw_sources(spark, folder))
    files = read_table(spark, folder, "landed_files")
    numbers = []
    for landed in (files.where(F.col("landed_at") < ntz_literal(until)), files):
        replace_reissued(wh, landed)
        numbers.append(max(wh.versions()))
    return versions.compare(wh, *numbers)


def trips_by_member(spark: SparkSession, namespace: str) -> DataFrame:
    """Trips and revenue for every pickup location of one pinned version."""
    fact, members = spark.table(f"{namespace}.all_taxi_trips"), spark.table(f"{namespace}.dim_location")
    totals = fact.groupBy(F.col("pickup_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue"))
    joined = members.join(totals, "location_id", "left")
    return joined.select(
        "location_id", "borough", "zone", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue")
    )


def report_from_pinned_version(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup location, from a version pinned before a month was added and from the one after."""
    wh = new_warehouse(spark, "pinned")
    W.refresh(wh, raw_sources(spark, folder, ("yellow_tripdata", *GREEN_SOURCES, LOOKUP_SOURCE)))
    earlier = wh.pin()
    W.append_month(wh, raw_sources(spark, folder, ("yellow_tripdata_text",)))
    reports = [trips_by_member(spark, namespace).select(F.lit(i).alias("version"), "*") for i, namespace in ((1, earlier), (2, wh.pin()))]
    return reports[0].unionByName(reports[1])


def clustered_reads(
    spark: SparkSession,
    folder: str,
    first_day: str = "2024-01-15",
    last_day: str = "2024-01-19",
    start: str = "07:00:00",
    end: str = "10:00:00",
    taxi_type_id: int | None = None,
) -> DataFrame:
    """Published trips of some days and a time of day; only the folders of those days are read.

    Both days are included, and the time ``start``, but not ``end``, which may be 24:00:00.
    """
    fact = published_trips(spark, folder)
    chosen = fact.where(F.col("pickup_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    time = F.date_format("pickup_datetime", "HH:mm:ss.SSSSSS")
    chosen = access.trips_by_keys(chosen.where((time >= start) & (time < end)), taxi_type_id=taxi_type_id)
    return chosen.select(*FACT_TRIPS.column_names)


# -- checks before publishing ---------------------------------------------------------


def _built(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, TableSpec]]:
    """The staged lookup and the seven tables a refresh would publish, built in memory."""
    src = TripSources.from_folder(spark, folder)
    fact = src.fact()
    dimensions = star_dimensions(spark, src)
    tables = {ZONE_LOOKUP_STAGING.qualified_name: (src.staged_lookup(), ZONE_LOOKUP_STAGING)}
    for spec in WAREHOUSE_TABLES:
        tables[spec.qualified_name] = (fact if spec is FACT_TRIPS else dimensions[spec.name], spec)
    return tables


def check_not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in every declared NOT NULL column of the tables a refresh would publish."""
    return C.not_null_report(spark, _built(spark, folder))


def check_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value and too-long values of every bounded text column."""
    src = TripSources.from_folder(spark, folder)
    dimensions = star_dimensions(spark, src)
    tables = {spec.qualified_name: (dimensions[spec.name], spec) for spec in WAREHOUSE_TABLES if spec is not FACT_TRIPS}
    return C.length_report(spark, {ZONE_LOOKUP_STAGING.qualified_name: (src.staged_lookup(), ZONE_LOOKUP_STAGING), **tables})


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and NULL primary keys of the lookup, the dimensions and the fact."""
    return C.key_report(spark, _built(spark, folder))


def check_orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign-key values without a dimension member, per key column."""
    src = TripSources.from_folder(spark, folder)
    dimensions = star_dimensions(spark, src)
    return C.orphan_report(spark, src.trip_rows(), dimensions)


# -- rejected rows and layout ---------------------------------------------------------


def quarantine_invalid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh that also keeps every rejected staged trip, with its source table and
    reason, in ``stg.rejected_trips``; returns those rows."""
    W.refresh(new_warehouse(spark, "quarantine"), raw_sources(spark, folder), keep_rejected=True)
    return spark.table(W.QUARANTINE_TABLE)


def write_fact_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact laid out by taxi type and pickup date; rows per written partition."""
    wh = new_warehouse(spark, "clustered")
    fact = TripSources.from_folder(spark, folder, lookup=False).fact()
    path = access.write_clustered(fact, f"{wh.root}/all_taxi_trips")
    return access.partition_counts(read_parts(spark, [path])).select(
        F.col("taxi_type_id").cast("int"), F.col("pickup_date").cast("date"), F.col("trips").cast("bigint")
    )


def denormalized_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write fact trips joined to every dimension as one wide table and read it back."""
    wh = new_warehouse(spark, "wide")
    src = TripSources.from_folder(spark, folder)
    fact = src.fact()
    dimensions = star_dimensions(spark, src)
    dimensions["dim_location"] = dimensions["dim_location"].checkpoint()
    dimensions["dim_rate_code"] = dimensions["dim_rate_code"].checkpoint()
    path = f"{wh.root}/denormalized_trips"
    denormalize(fact, dimensions).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

