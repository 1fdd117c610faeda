"""Raw inputs of a load and the staged, validated and modelled frames derived from them.

A folder of raw tables holds one Parquet file (or folder) per table, named after it:
``yellow_tripdata``, ``yellow_tripdata_text`` (the comma-separated yellow file, every field
as text), ``green_tripdata``, ``taxi_zone_lookup`` and ``source_files``. Everything here is a
lazy DataFrame; nothing is read until a job runs, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.expressions import load_time_literal
from cabstar.operators import dimensions as dims
from cabstar.operators.keys import number_rows
from cabstar.operators.trips import GREEN, YELLOW, valid_trips
from cabstar.schemas import FACT_TRIPS
from cabstar.sources.files import scan_parquet
from cabstar.sources.staging import stage_green, stage_yellow, stage_zone_lookup

YELLOW_SOURCES = ("yellow_tripdata", "yellow_tripdata_text")
GREEN_SOURCES = ("green_tripdata",)
LOOKUP_SOURCE = "taxi_zone_lookup"
MANIFEST_SOURCE = "source_files"


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, table))


@dataclass
class TripSources:
    """Raw sources of one load, by staging table; each list may hold several files."""

    spark: SparkSession
    yellow: dict[str, DataFrame]
    green: dict[str, DataFrame]
    lookup: DataFrame | None = None
    load_time: str = field(default_factory=lambda: _dt.datetime.now().replace(microsecond=0).isoformat(sep=" "))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, yellow=YELLOW_SOURCES, green=GREEN_SOURCES, lookup=True):
        return cls(
            spark,
            {name: read_table(spark, folder, name) for name in yellow},
            {name: read_table(spark, folder, name) for name in green},
            read_table(spark, folder, LOOKUP_SOURCE) if lookup else None,
        )

    # -- staging -----------------------------------------------------------------------
    def staged_yellow(self) -> DataFrame:
        return stage_yellow(*self.yellow.values())

    def staged_green(self) -> DataFrame:
        return stage_green(*self.green.values())

    def staged_lookup(self) -> DataFrame:
        return stage_zone_lookup(self.lookup)

    # -- fact --------------------------------------------------------------------------
    def trip_rows(self) -> DataFrame:
        """Valid trips of both feeds mapped to the 22 trip columns (no key, no audit times)."""
        return valid_trips(self.staged_yellow(), YELLOW).unionByName(valid_trips(self.staged_green(), GREEN))

    def fact(self) -> DataFrame:
        """The numbered fact (25 columns)."""
        return build_fact(self.staged_yellow(), self.staged_green(), self.load_time)

    # -- dimensions --------------------------------------------------------------------
    def location_members(self) -> DataFrame:
        """Lookup members plus the unknown member; placeholders add only NULL attributes."""
        return dims.location_members(self.spark, self.staged_lookup())

    def dim_location(self) -> DataFrame:
        return dims.dim_location(self.spark, self.staged_lookup(), [self.staged_yellow()])

    def dim_rate_code(self) -> DataFrame:
        return dims.dim_rate_code(self.spark, [self.staged_yellow()])


def build_fact(yellow: DataFrame, green: DataFrame, load_time=None, start: int = 1) -> DataFrame:
    """Valid yellow and green trips with dense keys (yellow first) and one load time, in 25 declared columns."""
    numbered = number_rows([valid_trips(yellow, YELLOW), valid_trips(green, GREEN)], key="trip_id", start=start)
    at = load_time_literal(load_time)
    return numbered.select(*[at.alias(c) if c in ("created_at", "updated_at") else F.col(c) for c in FACT_TRIPS.column_names])
