"""The lasting warehouse of a folder of raw tables: published once, then read by every selection."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cabstar.plans import warehouse as W
from cabstar.plans.inputs import GREEN_SOURCES, LOOKUP_SOURCE, YELLOW_SOURCES, read_table, table_path
from cabstar.plans.stored_trips import read_parts
from cabstar.schemas import FACT_TRIPS
from cabstar.session import work_root

ALL_SOURCES = (*YELLOW_SOURCES, *GREEN_SOURCES, LOOKUP_SOURCE)


def raw_sources(spark: SparkSession, folder: str, names=ALL_SOURCES) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def published_warehouse(spark: SparkSession, folder: str) -> W.Warehouse:
    """The warehouse of the raw tables in ``folder``; published on first use and anew when one of their files has changed."""
    paths = [table_path(folder, name) for name in ALL_SOURCES]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    files = sorted(tuple(map(str, r)) for r in listed.select("path", "length", "modificationTime").collect())
    name = hashlib.sha256(repr(files).encode()).hexdigest()[:24]
    wh = W.Warehouse(spark, f"{work_root(spark)}/cabstar/warehouses/{name}")
    if wh.published() is None:
        W.refresh(wh, raw_sources(spark, folder))
    return wh


def published_parts(spark: SparkSession, folder: str) -> list:
    return published_warehouse(spark, folder).published()[FACT_TRIPS.name]


def published_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The published fact with ``pickup_date``, so that selections skip the folders of other days."""
    return read_parts(spark, published_parts(spark, folder)).select(*FACT_TRIPS.column_names, "pickup_date")
