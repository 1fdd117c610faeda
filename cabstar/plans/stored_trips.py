"""How the published trips are stored: folders, days left out of them, and what is known about each day.

A version of the fact is a list of *parts*. A part is a folder laid out by taxi type and pickup date, or such a folder without some
of its days, when a later load has stored those days anew. Nothing is changed in place, so older versions stay readable, and
replacing a few trips rewrites only the days that hold them.

Next to each folder lies a small table with a row for each of its days: trips, latest dropoff and highest trip id. Selections by
dropoff or by time on the road skip days with it, though trips may take weeks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.expressions import date_literal, ntz_literal
from cabstar.schemas import FACT_TRIPS, TableSpec

#: A folder, or a folder with the days left out: {"folder": ..., "without": [[taxi_type_id, "yyyy-mm-dd"], ...]}.
Part = str | dict
#: The landed file that brought a trip; NULL for trips of other loads.
SOURCE_FILE = "source_file"
DAY = ("taxi_type_id", "pickup_date")
DAY_SCHEMA = "taxi_type_id int, pickup_date date, trips bigint, latest_dropoff timestamp_ntz, last_trip_id bigint"


def folder_of(part: Part) -> str:
    return part if isinstance(part, str) else part["folder"]


def left_out(part: Part) -> list[tuple[int, str]]:
    return [] if isinstance(part, str) else [tuple(day) for day in part["without"]]


def without_days(part: Part, days: Iterable[tuple[int, str]]) -> Part:
    """The part without further days."""
    days = sorted({*left_out(part), *((int(taxi), str(day)) for taxi, day in days)})
    return {"folder": folder_of(part), "without": [list(day) for day in days]} if days else part


def is_among(days: Sequence[tuple[int, str]]) -> Column:
    """Whether a trip is of one of these taxi types and pickup dates; a filter on partition columns, so other folders are skipped."""
    by_type: dict[int, list[str]] = {}
    for taxi, day in days:
        by_type.setdefault(int(taxi), []).append(str(day))
    each = [(F.col("taxi_type_id") == taxi) & F.col("pickup_date").isin([date_literal(d) for d in found]) for taxi, found in by_type.items()]
    return reduce(lambda a, b: a | b, each, F.lit(False))


def read_part(spark: SparkSession, part: Part) -> DataFrame:
    """The trips of one part: the fact's columns, ``source_file`` and ``pickup_date``."""
    schema = FACT_TRIPS.struct.add(SOURCE_FILE, "string").add("pickup_date", "date")
    rows = spark.read.schema(schema).parquet(folder_of(part)).select(*schema.fieldNames())
    return rows.where(~is_among(left_out(part))) if left_out(part) else rows


def read_parts(spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
    """The trips of a version, with ``source_file`` and ``pickup_date``."""
    return reduce(DataFrame.unionByName, [read_part(spark, part) for part in parts])


def part_sql(part: Part, spec: TableSpec) -> str:
    """A part as SQL text, for views."""
    columns = ", ".join(f"CAST({c.name} AS {c.dtype}) AS {c.name}" for c in spec.columns)
    days = left_out(part)
    where = ""
    if days:
        where = " WHERE NOT (" + " OR ".join(f"(taxi_type_id = {taxi} AND pickup_date = DATE'{day}')" for taxi, day in days) + ")"
    return f"SELECT {columns} FROM parquet.`{folder_of(part)}`{where}"


def days_folder(folder: str) -> str:
    return f"{folder}_days"


def write_days(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Store what is known about each day of a folder; returns its number of trips and its highest trip id (0 without trips)."""
    days = read_part(spark, folder).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("trips"), F.max("dropoff_datetime").alias("latest_dropoff"), F.max("trip_id").alias("last_trip_id")
    )
    days.coalesce(1).write.mode("errorifexists").parquet(days_folder(folder))
    total = spark.read.schema(DAY_SCHEMA).parquet(days_folder(folder)).agg(F.sum("trips"), F.max("last_trip_id")).first()
    return int(total[0] or 0), int(total[1] or 0)


def stored_days(spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
    """One row for each day of each part, with the number of the part in ``part``."""

    def of(i: int, part: Part) -> DataFrame:
        days = spark.read.schema(DAY_SCHEMA).parquet(days_folder(folder_of(part)))
        return days.where(~is_among(left_out(part))).withColumn("part", F.lit(i))

    return reduce(DataFrame.unionByName, [of(i, part) for i, part in enumerate(parts)])


def trips_reaching(spark: SparkSession, parts: Sequence[Part], start, end, condition: Column) -> DataFrame:
    """Trips that satisfy ``condition``, which only those can that are picked up by ``end`` and dropped off at ``start`` or later.

    Reads the days whose latest dropoff is late enough, whenever they were. Their number is that of calendar days, not of trips.
    """
    days = stored_days(spark, parts).where((F.col("latest_dropoff") >= ntz_literal(start)) & (F.col("pickup_date") <= ntz_literal(end).cast("date")))
    reached: dict[int, list[tuple[int, str]]] = {}
    for r in days.select("part", *DAY).collect():
        reached.setdefault(r.part, []).append((r.taxi_type_id, str(r.pickup_date)))
    found = [read_part(spark, parts[i]).where(is_among(chosen)) for i, chosen in sorted(reached.items())] or [read_part(spark, parts[0]).where(F.lit(False))]
    return reduce(DataFrame.unionByName, found).where(condition)
