"""Order trips so that a file holds few zones, few vendors and a short time of day at once.

Sorting by one column lets only selections by that column skip data. A space-filling curve takes turns between the bits of several
ranks, so every selection by one of them touches only some stretches of the order. Ranks follow the number of trips: a zone with a tenth of all
trips is a tenth of the scale, and is cut further by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_bounded

#: Bits of the rank of a zone and of a time of day.
BITS = 6


def ranks(trips: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """For each value of a column its place on a scale of 2^bits steps, by the share of trips with a lower value."""
    counts = trips.groupBy(column).agg(F.count(F.lit(1)).alias("trips"))  # a row for each zone or vendor
    before = F.sum("trips").over(W.orderBy(column).rowsBetween(W.unboundedPreceding, -1))
    share = F.coalesce(before, F.lit(0)) / F.sum("trips").over(W.partitionBy(F.lit(1)))
    return counts.select(F.col(column), F.floor(share * (1 << bits)).cast("int").alias(f"{column}_rank"))


def interleaved(columns: Sequence[tuple[Column, int]]) -> Column:
    """One number from several ranks of so many bits each, taking their highest bits in turn."""
    places = sorted(((bits - 1 - bit, i, bit) for i, (_, bits) in enumerate(columns) for bit in range(bits)), reverse=True)
    out = F.lit(0)
    for target, (_, i, bit) in enumerate(places):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(columns[i][0], bit).bitwiseAND(F.lit(1)), target))
    return out


def with_curve(trips: DataFrame, name: str = "curve") -> DataFrame:
    """Trips with their place on a curve through pickup zone, time of day and vendor."""
    minute = F.hour("pickup_datetime") * 60 + F.minute("pickup_datetime")
    time = F.floor(minute * (1 << BITS) / 1440).cast("int")
    zones, vendors = ranks(trips, "pickup_location_id"), ranks(trips, "vendor_id", 1)
    ranked = trips.join(broadcast_if_bounded(zones), "pickup_location_id", "left").join(broadcast_if_bounded(vendors), "vendor_id", "left")
    place = interleaved([(F.coalesce("pickup_location_id_rank", F.lit(0)), BITS), (time, BITS), (F.coalesce("vendor_id_rank", F.lit(0)), 1)])
    return ranked.select(*trips.columns, place.alias(name))
