"""Structured Streaming versions of staging, the fact load and hourly counts.

Sources are folders (or globs) of arriving Parquet files. Every query keeps its progress in
a checkpoint folder, so a stopped query resumes where it left off:

* Staging and zone enrichment write through Spark's file sink, whose own commit log makes
  each file's rows appear exactly once.
* The fact stream needs per-batch keys and load times, and the hourly counts need the
  complete result, so both use ``foreachBatch``; a batch's output is written to a fresh
  folder and committed by a marker in a ledger keyed by batch id, which makes a re-run of
  the same batch after a restart a no-op.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.expressions import cents, load_time_literal
from cabstar.operators.joins import broadcast_if_bounded
from cabstar.operators.keys import number_rows
from cabstar.operators.trips import YELLOW, Feed, valid_trips
from cabstar.plans.warehouse import StagingArea
from cabstar.schemas import FACT_TRIPS, GREEN_STAGING, TRIP_COLUMNS, YELLOW_STAGING, TableSpec
from cabstar.sources.staging import is_text_source, stage_file_rows

# Keys of one micro-batch start at (batch id + 1) * KEY_STRIDE, so batches never overlap.
KEY_STRIDE = 10**12


def file_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files matching ``pattern``, schema taken from them."""
    schema = spark.read.parquet(pattern).schema
    # Files count however old they are beside the newest one; by default a week is the limit.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def staged_stream(spark: SparkSession, pattern: str, feed: Feed, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw trip files conformed to the feed's staging table."""
    raw = file_stream(spark, pattern, max_files_per_trigger)
    spec = YELLOW_STAGING if feed is YELLOW else GREEN_STAGING
    return stage_file_rows(raw, spec, text=is_text_source(raw), source=pattern)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_files(
    spark: SparkSession, sources: dict[str, tuple[str, Feed]], root: str, available_now: bool = True
) -> dict[str, list[str]]:
    """Stream each source's files into its staging folder; returns folders per staging table.

    ``sources`` maps a source name to (file pattern, feed). Each source has its own sink and
    checkpoint under ``root``, so any source can be stopped and resumed on its own.
    """
    folders: dict[str, list[str]] = {}
    queries = []
    for name, (pattern, feed) in sources.items():
        spec = YELLOW_STAGING if feed is YELLOW else GREEN_STAGING
        sink = f"{root}/{spec.name}/{name}"
        q = (
            staged_stream(spark, pattern, feed)
            .writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .queryName(f"stage_{name}_{os.path.basename(root)}")
        )
        q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
        queries.append(q.start())
        folders.setdefault(spec.qualified_name, []).append(sink)
    if available_now:
        for q in queries:
            _run(q)
    return folders


def read_sinks(spark: SparkSession, folders: list[str], spec: TableSpec) -> DataFrame:
    """Rows of file-sink folders (only files their commit logs list)."""
    out = None
    for f in folders:
        df = spark.read.parquet(f).select(*spec.column_names)
        out = df if out is None else out.unionByName(df)
    return out


# -- fact -----------------------------------------------------------------------------


def trips_stream(spark: SparkSession, sources: dict[str, tuple[str, Feed]]) -> DataFrame:
    """Valid trips of all arriving files, mapped to the 22 trip columns."""
    out = None
    for pattern, feed in sources.values():
        t = valid_trips(staged_stream(spark, pattern, feed), feed)
        out = t if out is None else out.unionByName(t)
    return out


def stream_fact(spark: SparkSession, sources: dict[str, tuple[str, Feed]], root: str) -> DataFrame:
    """Append valid trips to the fact as files arrive; returns the fact rows written so far.

    Each micro-batch numbers its rows densely from ``(batch id + 1) * KEY_STRIDE`` and
    stamps them with the time it is written.
    """
    ledger = StagingArea(spark, f"{root}/fact")

    def write(batch: DataFrame, batch_id: int) -> None:
        source = f"batch_{batch_id:012d}"
        if source in ledger.committed():
            return
        numbered = number_rows([batch], key="trip_id", start=(batch_id + 1) * KEY_STRIDE)
        at = load_time_literal(_dt.datetime.now())
        rows = numbered.select(
            *[at.alias(c) if c in ("created_at", "updated_at") else F.col(c) for c in FACT_TRIPS.column_names]
        )
        ledger.commit_frame(source, FACT_TRIPS.qualified_name, rows)

    q = (
        trips_stream(spark, sources)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/fact")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return ledger.table(FACT_TRIPS)


# -- hourly counts --------------------------------------------------------------------


def hourly_counts_stream(trips: DataFrame) -> DataFrame:
    """Running trips and exact revenue per taxi type and pickup hour (no rows dropped)."""
    w = F.window("pickup_datetime", "1 hour")
    return trips.groupBy(w.alias("w"), "taxi_type_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).cast("decimal(18,2)").alias("revenue")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "taxi_type_id",
        "trips",
        "revenue",
    )


def _latest(ledger: StagingArea) -> DataFrame:
    records = ledger.committed()
    latest = max(records.values(), key=lambda r: r.source_table)
    return ledger.spark.read.parquet(latest.path)


def stream_hourly_counts(spark: SparkSession, sources: dict[str, tuple[str, Feed]], root: str) -> DataFrame:
    """Maintain hourly counts while trips arrive; returns the latest complete result.

    Without a watermark every window stays open, so late trips are always counted; the
    state holds one row per (hour, taxi type). Each trigger's complete result is committed
    under its batch id, and the newest committed result is the answer.
    """
    ledger = StagingArea(spark, f"{root}/hourly")

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger.commit_frame(f"batch_{batch_id:012d}", "hourly_trip_counts", batch)

    q = (
        hourly_counts_stream(trips_stream(spark, sources))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _latest(ledger)


# -- late trips -----------------------------------------------------------------------


def stream_late_counts(
    spark: SparkSession, sources: dict[str, tuple[str, Feed]], root: str, lateness_minutes: int = 120
) -> DataFrame:
    """Hourly counts with a lateness bound; trips arriving after their window closed are
    kept in a separate folder instead of being counted.

    The event-time watermark trails the latest pickup of earlier batches by
    ``lateness_minutes``; a window is closed once the watermark passes its end. Returns per
    window and taxi type the counted trips, their revenue and the trips set aside as late.
    """
    ledger = StagingArea(spark, f"{root}/late")
    bound = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lateness_minutes))

    def write(batch: DataFrame, batch_id: int) -> None:
        source = f"batch_{batch_id:012d}"
        done = ledger.committed()
        if source in done:
            return
        earlier = sorted(r.source_table for r in done.values() if r.target_table == "late_trip_counts")
        # Each summary carries the latest pickup seen up to its batch, so only the last is read.
        latest_pickup = (
            spark.read.parquet(done[earlier[-1]].path).agg(F.max("latest_pickup")).collect()[0][0] if earlier else None
        )
        hours = batch.withColumn("w", F.window("pickup_datetime", "1 hour")).select(
            "*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
        ).drop("w")
        if latest_pickup is None:
            late = F.lit(False)
        else:
            late = F.col("window_end") <= (F.lit(latest_pickup).cast("timestamp_ntz") - bound)
        ledger.commit_frame(f"{source}_late_rows", "late_trips", hours.where(late))
        summary = hours.groupBy("window_start", "window_end", "taxi_type_id").agg(
            F.count_if(~late).alias("trips"),
            F.sum(F.when(~late, cents("total_amount"))).cast("decimal(18,2)").alias("revenue"),
            F.count_if(late).alias("late_trips"),
            F.max("pickup_datetime").alias("max_pickup"),
        )
        running = F.max("max_pickup").over(Window.partitionBy())
        if latest_pickup is not None:
            running = F.greatest(running, F.lit(latest_pickup).cast("timestamp_ntz"))
        summary = summary.withColumn("latest_pickup", running)
        ledger.commit_frame(source, "late_trip_counts", summary)

    q = (
        trips_stream(spark, sources)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/late")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    paths = [r.path for r in ledger.committed().values() if r.target_table == "late_trip_counts"]
    return (
        spark.read.parquet(*paths)
        .groupBy("window_start", "window_end", "taxi_type_id")
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("late_trips").cast("bigint").alias("late_trips"),
        )
    )


# -- zone enrichment ------------------------------------------------------------------


def stream_with_zones(
    spark: SparkSession, sources: dict[str, tuple[str, Feed]], locations: DataFrame, root: str
) -> DataFrame:
    """Enrich arriving valid trips with pickup and dropoff borough and zone.

    The location members are a static table joined to each micro-batch, broadcast when
    under the size limit.
    """
    members = broadcast_if_bounded(locations.select("location_id", "borough", "zone"))
    pu = members.select(
        F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")
    )
    do = members.select(
        F.col("location_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")
    )
    enriched = (
        trips_stream(spark, sources)
        .join(pu, "pickup_location_id", "left")
        .join(do, "dropoff_location_id", "left")
        .select(*TRIP_COLUMNS, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    )
    sink = f"{root}/trips_with_zones"
    q = (
        enriched.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{root}/_checkpoints/zones")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(sink).select(*TRIP_COLUMNS, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")

