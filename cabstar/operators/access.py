"""Layout and access paths of the trip fact.

The fact is written partitioned by ``taxi_type_id`` and ``pickup_date`` with rows ordered by
pickup time inside each file, so that reads by taxi type, day or time range skip whole
folders (partition pruning) and row groups (Parquet min/max statistics). The selection
helpers below add the partition predicates that make those skips happen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from cabstar.functions.expressions import calendar_date, date_literal, ntz_literal
from cabstar.operators.joins import broadcast_if_bounded
from cabstar.session import work_root

PARTITION_COLUMNS = ("taxi_type_id", "pickup_date")
DEFAULT_ROWS_PER_FILE = 5_000_000
#: Trips that one task orders and writes: about 250 MB in memory.
ROWS_PER_TASK = 1_000_000
#: How the names of columns end whose values nearly all differ.
MOSTLY_DIFFERENT = ("trip_id", "pickup_datetime", "dropoff_datetime")


def trip_writer(trips: DataFrame) -> DataFrameWriter:
    """A writer of Parquet files that looks up no ids and times of trips in dictionaries.

    Nearly every trip has its own, so a dictionary of them saves hardly any space, and building it takes time.
    """
    writer = trips.write.mode("errorifexists")
    for name in trips.columns:
        if name.endswith(MOSTLY_DIFFERENT):
            writer = writer.option(f"parquet.enable.dictionary#{name}", "false")
    return writer


def write_clustered(
    fact: DataFrame,
    path: str,
    partition_by=PARTITION_COLUMNS,
    sort_by: str = "pickup_datetime",
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> str:
    """Write ``fact`` under ``path`` (which must not exist) laid out for pruning.

    Range partitioning on (taxi type, pickup date, pickup time) samples the data to cut it
    into balanced tasks, so one very busy day is split over several tasks instead of
    landing whole in one; each task sorts its slice by pickup time before writing.
    """
    laid_out = fact.withColumn("pickup_date", calendar_date("pickup_datetime"))
    keys = [*partition_by, sort_by]
    (
        trip_writer(laid_out.repartitionByRange(*keys).sortWithinPartitions(*keys))
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def write_numbered(trips: DataFrame, path: str, key: str = "trip_id", rows_per_task: int = ROWS_PER_TASK) -> str:
    """Write new trips under ``path``, laid out like :func:`write_clustered`, and number them 1 to n by taxi type and pickup time.

    Trips are first counted for each minute, which reads few columns. A running sum over these counts gives each minute its first
    number and its task, so trips are exchanged once and neither sampled nor stored in between. Numbers are given while the
    rows are written, so a task that is repeated leaves no gap and no number twice.
    """
    minute = F.hour("pickup_datetime") * 60 + F.minute("pickup_datetime")
    placed = trips.withColumns({"pickup_date": calendar_date("pickup_datetime"), "__minute": minute})
    keys = [*PARTITION_COLUMNS, "__minute"]
    work_root(trips.sparkSession)  # sees to a folder for the checkpoint
    before = F.sum("n").over(Window.orderBy(*keys)) - F.col("n")  # a row for each minute
    minutes = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, before.alias("__before")).checkpoint()
    last = minutes.agg(F.max("__before")).first()[0] or 0
    dealt = placed.join(broadcast_if_bounded(minutes), keys).withColumn("__task", F.floor(F.col("__before") / rows_per_task).cast("int"))
    # ``__before`` differs for each minute and rises with it, so it stands for all of ``keys``. One number is compared faster than several.
    number = F.col("__before") + F.row_number().over(Window.partitionBy("__before", "__task").orderBy("pickup_datetime"))
    numbered = (
        dealt.repartitionById(last // rows_per_task + 1, F.col("__task"))
        .withColumn(key, number.cast("bigint"))
        .sortWithinPartitions(*PARTITION_COLUMNS, key)
        .select(key, *trips.columns, "pickup_date")
    )
    trip_writer(numbered).option("maxRecordsPerFile", DEFAULT_ROWS_PER_FILE).partitionBy(*PARTITION_COLUMNS).parquet(path)
    return path


def read_clustered(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a clustered fact folder back; ``columns`` restores the declared order."""
    df = spark.read.parquet(path)
    return df.withColumn("pickup_date", F.col("pickup_date").cast("date")).select(*columns, "pickup_date") if columns else df


def partition_counts(clustered: DataFrame) -> DataFrame:
    """Rows per written (taxi_type_id, pickup_date) partition."""
    return clustered.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_keys(fact: DataFrame, **keys: int) -> DataFrame:
    """Trips whose key columns equal all given values (-1 selects NULL source codes)."""
    cond = F.lit(True)
    for name, value in keys.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(int(value)))
    return fact.where(cond)


def _has_partition_date(fact: DataFrame) -> bool:
    return "pickup_date" in fact.columns


def trips_by_time(fact: DataFrame, column: str, start, end) -> DataFrame:
    """Trips whose ``column`` (pickup or dropoff time) lies in the half-open [start, end).

    On a clustered fact a bound on ``pickup_date`` is added so partitions are pruned; a
    dropoff range bounds pickups from above only, as pickup precedes dropoff.
    """
    if column not in ("pickup_datetime", "dropoff_datetime"):
        raise ValueError(f"not a trip time: {column}")
    lo, hi = ntz_literal(start), ntz_literal(end)
    out = fact.where((F.col(column) >= lo) & (F.col(column) < hi))
    if _has_partition_date(fact):
        end_day = _as_datetime(end).date()
        out = out.where(F.col("pickup_date") <= date_literal(end_day))
        if column == "pickup_datetime":
            out = out.where(F.col("pickup_date") >= date_literal(_as_datetime(start).date()))
    return out


def trips_by_day(fact: DataFrame, day, location: int | None = None, taxi_type: int | None = None) -> DataFrame:
    """Trips picked up on calendar ``day``, optionally in one pickup zone and of one taxi type."""
    day = _as_date(day)
    nxt = day + _dt.timedelta(days=1)
    out = fact.where(
        (F.col("pickup_datetime") >= ntz_literal(_dt.datetime.combine(day, _dt.time())))
        & (F.col("pickup_datetime") < ntz_literal(_dt.datetime.combine(nxt, _dt.time())))
    )
    if _has_partition_date(fact):
        out = out.where(F.col("pickup_date") == date_literal(day))
    return trips_by_keys(out, pickup_location_id=location, taxi_type_id=taxi_type)


def trips_by_attributes(fact: DataFrame, locations: DataFrame, borough: str | None = None, zone: str | None = None) -> DataFrame:
    """Trips whose pickup member has exactly the given borough and/or zone text."""
    cond = F.lit(True)
    if borough is not None:
        cond = cond & (F.col("borough") == F.lit(borough))
    if zone is not None:
        cond = cond & (F.col("zone") == F.lit(zone))
    ids = locations.where(cond).select(F.col("location_id").alias("pickup_location_id")).distinct()
    return fact.join(broadcast_if_bounded(ids), "pickup_location_id", "left_semi").select(*fact.columns)


def trips_by_month(fact: DataFrame, calendar: DataFrame, year: int, month: int) -> DataFrame:
    """Trips picked up in a calendar year and month, with date_id, day_of_week and is_weekend."""
    first = _dt.date(year, month, 1)
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    in_month = fact.where(
        (F.col("pickup_datetime") >= ntz_literal(_dt.datetime.combine(first, _dt.time())))
        & (F.col("pickup_datetime") < ntz_literal(_dt.datetime.combine(nxt, _dt.time())))
    )
    days = calendar.where((F.col("year") == year) & (F.col("month") == month)).select(
        F.col("date").alias("__day"), "date_id", "day_of_week", "is_weekend"
    )
    # At most 31 calendar rows: a bounded broadcast.
    joined = in_month.join(F.broadcast(days), calendar_date("pickup_datetime") == F.col("__day"))
    return joined.select(*[c for c in fact.columns if c != "pickup_date"], "date_id", "day_of_week", "is_weekend")


def _as_datetime(v) -> _dt.datetime:
    if isinstance(v, _dt.datetime):
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime.combine(v, _dt.time())
    return _dt.datetime.fromisoformat(str(v))


def _as_date(v) -> _dt.date:
    if isinstance(v, _dt.datetime):
        return v.date()
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))
