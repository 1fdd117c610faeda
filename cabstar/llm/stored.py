"""Intermediate tables in the shared work folder.

An operator that reads a result several times writes it once and goes on from the written files. That
cuts the lineage, fixes the rows, and survives the loss of executors, because the files lie in the
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a folder that holds a Parquet file or folder per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Marks of the sieve: its broadcast table never has more rows than this.
SIEVE_MARKS = 1 << 20


def sieved(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``df`` without most rows whose ``key`` is not in ``wanted``; none that is in it is lost.

    A join that follows then shuffles fewer rows. Keys are hashed to at most ``SIEVE_MARKS`` marks, so the
    table that is broadcast has a fixed bound however large ``wanted`` is.
    """
    def mark(name: str):
        return F.pmod(F.xxhash64(F.col(name)), F.lit(SIEVE_MARKS)).cast("int")

    marks = wanted.select(mark(key).alias("_mark")).distinct()
    return df.withColumn("_mark", mark(key)).join(F.broadcast(marks), "_mark", "left_semi").drop("_mark")
