"""Trips as vehicles deliver them: what each delivery changes, and which trips come too late.

A delivery is all trips with the same ``landed_at``. Both jobs go by that time and not by the latest pickup seen, so a meter with
a wrong clock changes nothing for other trips, and it does not matter how the stream is cut into batches. Each batch is stored
under its number and counts once, also when it runs again after a stop.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.expressions import calendar_date, cents, hour_start
from cabstar.operators.trips import YELLOW, is_valid
from cabstar.plans.warehouse import StagingArea
from cabstar.streaming.trips import file_stream

ARRIVALS = replace(YELLOW, name="arrivals", pickup="pickup_datetime", dropoff="dropoff_datetime")
#: Rows with the same values here are one trip, however often it was sent.
TRIP = ("taxi_type_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "trip_distance", "total_amount")
TRIP_SCHEMA = (
    "taxi_type_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, "
    "trip_distance double, total_amount double, landed_at timestamp_ntz, pickup_date date"
)
DAY_SCHEMA = (
    "pickup_date date, taxi_type_id int, landed_at timestamp_ntz, trips_added bigint, trips_known bigint, revenue_known decimal(18,2), batch bigint"
)
LATE_SCHEMA = "window_start timestamp_ntz, taxi_type_id int, trips bigint, revenue decimal(18,2), late_trips bigint"


def _drain(stream: DataFrame, write, checkpoint: str) -> None:
    """Hand all that has arrived to ``write``, going on after the last finished batch."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _stored(ledger: StagingArea, kind: str, schema: str) -> DataFrame:
    paths = [r.path for r in ledger.committed().values() if r.target_table == kind]
    return ledger.spark.read.schema(schema).parquet(*paths) if paths else ledger.spark.createDataFrame([], schema)


def day_revisions(trips: DataFrame) -> DataFrame:
    """For each pickup date and taxi type, one row for every delivery that brought new trips, with all that is known by then."""
    first = trips.groupBy(*TRIP, "pickup_date").agg(F.min("landed_at").alias("landed_at"))
    added = first.groupBy("pickup_date", "taxi_type_id", "landed_at").agg(
        F.count(F.lit(1)).alias("trips_added"), F.sum(cents("total_amount")).alias("revenue")
    )
    so_far = Window.partitionBy("pickup_date", "taxi_type_id").orderBy("landed_at")
    return added.select(
        "pickup_date", "taxi_type_id", "landed_at", "trips_added",
        F.sum("trips_added").over(so_far).alias("trips_known"), F.sum("revenue").over(so_far).cast("decimal(18,2)").alias("revenue_known"),
    )


def stream_restated_days(spark: SparkSession, pattern: str, root: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Keep the days' trips and revenue current while deliveries arrive; returns every revision of every day.

    A batch stores its trips in order of pickup date and works out anew only the days that it touches, from all trips of these
    days. Trips of other days are skipped in the stored files.
    """
    ledger = StagingArea(spark, f"{root}/restated")

    def write(batch: DataFrame, batch_id: int) -> None:
        source = f"batch_{batch_id:012d}"
        came = batch.where(is_valid(ARRIVALS)).groupBy(*TRIP).agg(F.min("landed_at").alias("landed_at")).withColumn("pickup_date", calendar_date("pickup_datetime"))
        record = ledger.commit_frame(source, "arrived_trips", came.repartitionByRange("pickup_date", "pickup_datetime").sortWithinPartitions("pickup_date"))
        # Calendar days, not trips: their number doesn't grow with the traffic.
        days = [r[0] for r in spark.read.schema(TRIP_SCHEMA).parquet(record.path).select("pickup_date").distinct().collect()]
        known = _stored(ledger, "arrived_trips", TRIP_SCHEMA).where(F.col("pickup_date").isin(days))
        ledger.commit_frame(f"{source}_days", "restated_days", day_revisions(known).withColumn("batch", F.lit(batch_id).cast("bigint")))

    _drain(file_stream(spark, pattern, max_files_per_batch), write, f"{root}/_checkpoints/restated")
    days = _stored(ledger, "restated_days", DAY_SCHEMA)
    latest = days.withColumn("latest", F.max("batch").over(Window.partitionBy("pickup_date")))
    return latest.where("batch = latest").drop("batch", "latest")


def stream_late_arrivals(spark: SparkSession, pattern: str, root: str, lateness_minutes: int, max_files_per_batch: int | None = None) -> DataFrame:
    """Trips and revenue per pickup hour and taxi type; trips that land after their hour has closed are set aside.

    An hour closes ``lateness_minutes`` after its end. Late trips are counted in ``late_trips`` and kept as rows under
    ``root``, not in the hour's other figures.
    """
    ledger = StagingArea(spark, f"{root}/late_arrivals")
    late = F.col("landed_at") >= F.timestamp_add("MINUTE", F.lit(60 + lateness_minutes), F.col("window_start"))

    def write(batch: DataFrame, batch_id: int) -> None:
        source = f"batch_{batch_id:012d}"
        trips = batch.where(is_valid(ARRIVALS)).withColumn("window_start", hour_start("pickup_datetime"))
        ledger.commit_frame(f"{source}_late_rows", "late_trips", trips.where(late))
        hours = trips.groupBy("window_start", "taxi_type_id").agg(
            F.count_if(~late).alias("trips"), F.sum(F.when(~late, cents("total_amount"))).cast("decimal(18,2)").alias("revenue"), F.count_if(late).alias("late_trips")
        )
        ledger.commit_frame(source, "late_trip_counts", hours)

    _drain(file_stream(spark, pattern, max_files_per_batch), write, f"{root}/_checkpoints/late_arrivals")
    counts = _stored(ledger, "late_trip_counts", LATE_SCHEMA).groupBy("window_start", "taxi_type_id").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.sum("late_trips").alias("late_trips")
    )
    return counts.select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "taxi_type_id", "trips", "revenue", "late_trips")
