"""Table and database sinks.

Appends never deduplicate: writing the same rows twice stores them twice, as an ``INSERT``
would. For restartable loads use :class:`cabstar.plans.warehouse.StagingArea`, which
commits each source once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Rows per database round trip: large enough to amortise the trip, small enough for one insert batch.
DEFAULT_BATCH_ROWS = 300_000


def append_table(df: DataFrame, table: str, rows_per_file: int = 5_000_000) -> int:
    """Append ``df`` to catalog table ``table`` by column name (created if absent).

    Returns the rows written, counted during the write itself.
    """
    obs = Observation(f"append_{table}")
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        target_columns = spark.table(table).columns
        missing = [c for c in df.columns if c not in target_columns]
        if missing:
            raise ValueError(f"columns not in {table}: {missing}")
        aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target_columns])
        aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(table)
    else:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).saveAsTable(table)
    return int(obs.get["rows"])


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    max_connections: int = 16,
) -> None:
    """Append ``df`` to a relational database table over JDBC, creating it if absent.

    Column names are lower-cased; rows go in batches of at most ``batch_rows`` per round
    trip, and at most ``max_connections`` tasks write at once so the database is not
    flooded by a large cluster.
    """
    lowered = df.toDF(*[c.lower() for c in df.columns]).coalesce(max_connections)
    (
        lowered.write.mode("append")
        .option("batchsize", batch_rows)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )
