"""Where and when people travel: rides that could be shared, flows that are safe to release, and expected demand.

All jobs first sum trips up to counts for zones and times, with partial sums in each task, so a zone with a third of all trips is
small before anything is exchanged or ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.expressions import UNKNOWN_KEY, calendar_date, hour_start, ntz_literal
from cabstar.operators.trips import repeats_together
from cabstar.plans.inputs import TripSources
from cabstar.schemas import TRIP_COLUMNS
from cabstar.session import work_root

ROUTE = ("pickup_location_id", "dropoff_location_id")
#: Whole days before the cutoff that a forecast learns from.
LEARN_DAYS = 21
#: How many trips of its own a zone needs in an hour of the day until they weigh as much as what zone and hour suggest.
OWN_WEIGHT = 10


def different_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The fact trips of a folder, exact repeats once."""
    return repeats_together(TripSources.from_folder(spark, folder, lookup=False).trip_rows()).select(*TRIP_COLUMNS).distinct()


# -- shared rides ---------------------------------------------------------------------


def _joined_spans(spans: DataFrame, keys: tuple[str, ...], minutes: int) -> DataFrame:
    """Join spans (``first``, ``last``, ``trips``) of equal ``keys`` that follow each other within ``minutes``."""
    ordered = Window.partitionBy(*keys).orderBy("first")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last").over(ordered), F.col("first"))
    marked = spans.withColumn("opens", F.when(gap <= minutes * 60_000_000, 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("opens").over(ordered))
    return numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))


def shareable_report(trips: DataFrame, wait: int = 5) -> DataFrame:
    """Trips of each route and the largest number of pairs that leave at most ``wait`` minutes apart.

    A run is a series of departures with no gap longer than the wait. Neighbours in a run can always ride together and trips of
    different runs never can, so a run of n trips saves n / 2 rides, rounded down. Runs are found within each hour first and
    then joined over the hours, so that no task orders all departures of a busy route.
    """
    routes = trips.where((F.col(ROUTE[0]) != UNKNOWN_KEY) & (F.col(ROUTE[1]) != UNKNOWN_KEY))
    departures = routes.groupBy(*ROUTE, "pickup_datetime").agg(F.count(F.lit(1)).alias("trips"))
    spans = departures.select(
        *ROUTE, hour_start("pickup_datetime").alias("hour"), F.col("pickup_datetime").alias("first"), F.col("pickup_datetime").alias("last"), "trips"
    )
    runs = _joined_spans(_joined_spans(spans, (*ROUTE, "hour"), wait), ROUTE, wait)
    return runs.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips DIV 2")).alias("rides_saved"))


def shareable_rides(spark: SparkSession, folder: str, wait: int = 5) -> DataFrame:
    """How many rides each route could save if passengers leaving within ``wait`` minutes shared a cab in pairs."""
    return shareable_report(different_trips(spark, folder), wait)


# -- safe release ---------------------------------------------------------------------


def safe_flows_report(trips: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """Counts of at least ``k`` trips, each trip in the finest group that is large enough, or in none.

    Trips are grouped by route and hour, then route and date, then both boroughs and date, then both boroughs and month. Each
    level only counts the trips that no finer group released. Only the first level reads trips; the others add up its counts.
    """
    boroughs = ("pickup_borough", "dropoff_borough")
    work_root(trips.sparkSession)  # sees to a folder for the checkpoint
    hourly = trips.groupBy(*ROUTE, hour_start("pickup_datetime").alias("starts_at")).agg(F.count(F.lit(1)).alias("trips")).checkpoint()

    def coarser(counts: DataFrame, keys: tuple[str, ...], start: Column) -> DataFrame:
        left = counts.where(F.col("trips") < k)
        return left.groupBy(*keys, start.cast("timestamp_ntz").alias("starts_at")).agg(F.sum("trips").alias("trips"))

    date = calendar_date("starts_at")
    daily = coarser(hourly, ROUTE, date)
    named = daily
    for place, borough in zip(ROUTE, boroughs, strict=True):
        named = named.join(locations.select(F.col("location_id").alias(place), F.col("borough").alias(borough)), place, "left")
    wide = coarser(named, boroughs, date)
    monthly = coarser(wide, boroughs, F.trunc(date, "month"))

    def released(level: int, counts: DataFrame) -> DataFrame:
        places = [F.col(c) if c in counts.columns else F.lit(None).cast("int" if c in ROUTE else "string").alias(c) for c in (*ROUTE, *boroughs)]
        return counts.where(F.col("trips") >= k).select(F.lit(level).alias("level"), *places, "starts_at", "trips")

    return reduce(DataFrame.unionByName, [released(i, counts) for i, counts in enumerate((hourly, daily, wide, monthly), 1)])


def release_safe_flows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Flows between places as finely as possible, without a group of fewer than ``k`` trips."""
    return safe_flows_report(different_trips(spark, folder), TripSources.from_folder(spark, folder).location_members(), k)


# -- forecast -------------------------------------------------------------------------


def expected_pickups(trips: DataFrame, cutoff: str, days: int = LEARN_DAYS) -> DataFrame:
    """Expected pickups a day for each zone and hour of the day, from the trips of the ``days`` days before ``cutoff``.

    The share of a zone in all trips and that of an hour give a first guess. The more trips a zone has in an hour, the more its
    own count decides. Trips outside these days, those of wrong clocks included, have no say.
    """
    end = ntz_literal(cutoff)
    learnt = trips.where((F.col("pickup_datetime") < end) & (F.col("pickup_datetime") >= F.timestamp_add("DAY", F.lit(-days), end)))
    counts = learnt.groupBy(F.col("pickup_location_id").alias("location_id"), F.hour("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("own"))
    of_zone = counts.groupBy("location_id").agg(F.sum("own").alias("of_zone"))
    of_hour = counts.groupBy("hour").agg(F.sum("own").alias("of_hour"))
    every = of_hour.agg(F.sum("of_hour").alias("every"))
    # One row for each zone and hour of the day: 24 rows and a single one are sent to all tasks.
    guess = of_zone.crossJoin(F.broadcast(of_hour)).crossJoin(F.broadcast(every)).withColumn("guess", F.col("of_zone") * F.col("of_hour") / F.col("every"))
    own = F.coalesce("own", F.lit(0))
    rate = F.col("guess") * (OWN_WEIGHT + own) / (OWN_WEIGHT + F.col("guess")) / days
    return guess.join(counts, ["location_id", "hour"], "left").select("location_id", "hour", rate.alias("expected_trips"))


def forecast_report(trips: DataFrame, locations: DataFrame, cutoff: str) -> DataFrame:
    """Every zone and hour of the seven days from ``cutoff`` (a whole hour), with its pickups and the expected ones."""
    begin = ntz_literal(cutoff)
    end = F.timestamp_add("DAY", F.lit(7), begin)
    hours = F.transform(F.sequence(F.lit(0), F.lit(7 * 24 - 1)), lambda i: F.timestamp_add("HOUR", i, begin))
    grid = locations.where(F.col("location_id") != UNKNOWN_KEY).select("location_id", F.explode(hours).alias("hour_start"))
    coming = trips.where((F.col("pickup_datetime") >= begin) & (F.col("pickup_datetime") < end))
    actual = coming.groupBy(F.col("pickup_location_id").alias("location_id"), hour_start("pickup_datetime").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    found = grid.join(actual, ["location_id", "hour_start"], "left").withColumn("hour", F.hour("hour_start"))
    return found.join(expected_pickups(trips, cutoff), ["location_id", "hour"], "left").select(
        "location_id", "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips")
    )


def forecast_zone_demand(spark: SparkSession, folder: str, cutoff: str = "2024-01-25 00:00:00") -> DataFrame:
    """Expected and actual pickups of every zone for each hour of the week from ``cutoff``."""
    src = TripSources.from_folder(spark, folder)
    return forecast_report(src.trip_rows(), src.dim_location(), cutoff)
