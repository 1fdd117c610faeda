"""Fare estimates from past trips.

The estimate for a trip is the median fare of past trips like it: of about the same distance, with the same rate code and
taxi type. Where too few such trips are known, taxi type is given up first, then rate code, then distance. Medians come from
exact counts of each fare in cents, so neither a few absurd fares nor the order of rows moves them, and a class of trips
with very many rows is summed up before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.expressions import cents, ntz_literal
from cabstar.operators.joins import broadcast_if_bounded
from cabstar.plans.inputs import TripSources
from cabstar.session import work_root

#: Columns known when a trip is booked.
BOOKED = (
    "taxi_type_id", "vendor_id", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "passenger_count", "rate_code_id", "trip_distance",
)
#: Distances of one class differ by so much at most, and all beyond the farthest (in miles) count as one.
DISTANCE_RATIO = 1.06
FARTHEST = 100.0
#: A class of fewer past trips than this gives no estimate, except that of all trips.
LEAST_TRIPS = 10


def _class_columns() -> list[Column]:
    """What makes trips alike, the most important first; never NULL."""
    miles = F.nanvl(F.least(F.greatest("trip_distance", F.lit(0.0)), F.lit(FARTHEST)), F.lit(FARTHEST))
    distance = F.floor(F.log(DISTANCE_RATIO, miles + 0.5)).cast("int")
    return [F.coalesce(c, F.lit(-1000)) for c in (distance, F.col("rate_code_id"), F.col("taxi_type_id"))]


def _classes() -> list[Column]:
    """The classes of a trip as arrays, from that of all trips to the narrowest."""
    columns = _class_columns()
    return [F.array(*columns[:n]).cast("array<int>") for n in range(len(columns) + 1)]


def median_fares(past: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """The median fare of each class (``alike``) of past trips with a fare."""
    fares = past.select(F.array(*_classes()).alias("classes"), cents("fare_amount").alias("fare")).where("fare IS NOT NULL")
    counts = fares.groupBy("classes", "fare").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.explode("classes").alias("alike"), "fare", "n").groupBy("alike", "fare").agg(F.sum("n").alias("n"))
    every = Window.partitionBy("alike")
    upto = every.orderBy("fare").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("alike", "fare", F.sum("n").over(upto).alias("upto"), F.sum("n").over(every).alias("trips"))
    enough = (F.col("trips") >= least_trips) | (F.size("alike") == 0)
    return ranked.where(enough & (2 * F.col("upto") >= F.col("trips"))).groupBy("alike").agg(F.min("fare").cast("double").alias("median"))


def estimated_fares(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """``trips`` as booked, with their actual ``fare_amount`` and the ``estimated_fare``.

    The estimate is NULL only if there was no trip to learn from. ``medians`` has a row for each class, which is sent to all
    tasks unless rate codes make them too many; it should be stored, as every kind of class is looked up by itself.
    """
    found = []
    out = trips.select(*BOOKED, "fare_amount")
    for n, alike in enumerate(_classes()):
        level = medians.where(F.size("alike") == n).select(F.col("alike").alias(f"alike_{n}"), F.col("median").alias(f"median_{n}"))
        out = out.join(broadcast_if_bounded(level), alike == F.col(f"alike_{n}"), "left")
        found.insert(0, f"median_{n}")
    return out.select(*BOOKED, "fare_amount", F.coalesce(*found).alias("estimated_fare"))


def estimate_fares(spark: SparkSession, folder: str, cutoff: str = "2024-01-25 00:00:00") -> DataFrame:
    """Learn fares from the trips picked up before ``cutoff`` and estimate those of all later ones."""
    trips = TripSources.from_folder(spark, folder, lookup=False).trip_rows()
    early = F.col("pickup_datetime") < ntz_literal(cutoff)
    work_root(spark)  # sees to a folder for the checkpoint
    return estimated_fares(trips.where(~early), median_fares(trips.where(early)).checkpoint())
