"""Join helpers: size-checked broadcasts and key-set operations.

A side is broadcast only when its row count is known to be under a limit; otherwise the
join is left to Spark's shuffle joins (and adaptive execution), so nothing that grows with
the data is ever shipped whole to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling for broadcasting a dimension-like side.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows`` is a known bound (a seed table, a calendar); when omitted the rows are counted,
    so pass only small, already-materialised sides without a bound.
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, priority: str | None = None) -> DataFrame:
    """``target`` plus the ``incoming`` rows whose key it lacks; an existing row always wins.

    Among incoming rows sharing a key the one with the smallest ``priority`` wins (or any
    one of them when no priority is given). Dedup is an aggregate, so a key held by many
    rows is combined map-side instead of landing whole in one task.
    """
    cols = target.columns
    if priority is not None:
        first = incoming.groupBy(key).agg(F.min_by(F.struct(*[c for c in cols if c != key]), F.col(priority)).alias("__r"))
    else:
        first = incoming.groupBy(key).agg(F.first(F.struct(*[c for c in cols if c != key])).alias("__r"))
    first = first.select(key, "__r.*").select(*cols)
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new)


def union_keys(df: DataFrame, cols: Sequence[str], name: str = "key") -> DataFrame:
    """Distinct non-NULL values of several key columns in one scan; combinations are made distinct first, as they are few beside the rows."""
    return (
        df.select(*cols)
        .distinct()
        .select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
    )
