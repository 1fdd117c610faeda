"""Dense surrogate keys 1..n without a global sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` alone is unique but not dense. Instead each row is
tagged with its partition index and its position inside that partition, and the tagged rows
are written once. Counting and numbering both start from the written rows, so how files are
split, or which executors are lost, cannot change a key. A running sum over the counts (one
row per partition, never per trip) gives each partition its first key, and a join adds it to
the positions. The trips themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_bounded
from cabstar.session import new_run_dir

_PART, _POS, _GROUP = "__part", "__pos", "__group"
# Rows a broadcast offset table may hold: one row of three numbers per partition.
MAX_BROADCAST_PARTITIONS = 4_000_000


def _tag(df: DataFrame, group: int) -> DataFrame:
    # The partition index sits in the upper 31 bits of monotonically_increasing_id.
    mono = F.monotonically_increasing_id()
    return df.select(
        F.lit(group).alias(_GROUP),
        F.shiftright(mono, 33).alias(_PART),
        (mono - F.shiftleft(F.shiftright(mono, 33), 33)).alias(_POS),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def number_rows(parts: Sequence[DataFrame], key: str = "trip_id", start: int = 1) -> DataFrame:
    """Give the rows of ``parts`` the keys ``start``..``start+n-1``, part by part.

    Every row of ``parts[0]`` gets a smaller key than any row of ``parts[1]`` and so on.
    Returns the numbered union, ``key`` first. A row whose partition has no first key fails the
    job rather than vanish.
    """
    spark = parts[0].sparkSession
    tagged = _tag(parts[0], 0)
    for i, p in enumerate(parts[1:], start=1):
        tagged = tagged.unionByName(_tag(p, i))
    path = new_run_dir(spark, "numbered_rows")
    tagged.write.parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    # One row per (part, partition): small, so a single-partition window is fine here.
    order = Window.orderBy(_GROUP, _PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = stored.groupBy(_GROUP, _PART).count()
    offsets = counts.select(_GROUP, _PART, (F.sum("count").over(order) - F.col("count") + F.lit(start)).alias("__first")).checkpoint()
    first = F.coalesce("__first", F.raise_error("a partition of numbered rows has no first key").cast("bigint"))
    return stored.join(broadcast_if_bounded(offsets, max_rows=MAX_BROADCAST_PARTITIONS), [_GROUP, _PART], "left").select(
        (first + F.col(_POS)).cast("bigint").alias(key), *[F.col(f"`{c}`") for c in parts[0].columns]
    )
