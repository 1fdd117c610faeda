"""File scans and routing of source files by name.

A source file is read as comma-separated text when its name contains ``.csv`` anywhere,
as Parquet when it contains ``.parquet``, and rejected otherwise. The test is
case-sensitive and CSV wins, so ``a.csv.parquet`` is text and ``a.CSV`` is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV = "csv"
PARQUET = "parquet"
UNSUPPORTED = "unsupported"


def file_format(name: str) -> str | None:
    """'csv', 'parquet' or None for a file name (driver-side twin of :func:`format_of`)."""
    if ".csv" in name:
        return CSV
    if ".parquet" in name:
        return PARQUET
    return None


def file_name_of(url: str | Column) -> Column:
    """The part of a URL or path after its last '/', surrounding white space removed."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(F.substring_index(url, "/", -1), r"^\s+|\s+$", "")


def format_of(file_name: str | Column) -> Column:
    """'csv', 'parquet' or 'unsupported' for a column of file names."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        F.when(name.contains(".csv"), F.lit(CSV))
        .when(name.contains(".parquet"), F.lit(PARQUET))
        .otherwise(F.lit(UNSUPPORTED))
    )


def scan_parquet(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Every row and column of one or more Parquet files, folders or globs."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.parquet(*paths)


def scan_csv(
    spark: SparkSession,
    paths: str | Iterable[str],
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Comma-separated text with a header; every field is read as text unless ``infer``.

    Columns are bound by their header names, never by position; ``""`` inside quotes is an
    escaped quote. ``multiLine`` stays off unless asked for, because it stops Spark from
    splitting a file across tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", infer)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
    )
    # The reader takes the first file's header for all, so files are read in sets with equal headers.
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    firsts = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    alike: dict[str, list[str]] = {}
    for row in firsts.collect():  # one row per file
        alike.setdefault(row["header"], []).append(unquote(row["file"]))
    if len(alike) <= 1:
        return reader.csv(paths)
    frames = [reader.csv(sorted(files)) for _, files in sorted(alike.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_by_format(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read ``path`` as CSV or Parquet according to its name; ValueError otherwise."""
    fmt = file_format(path.rsplit("/", 1)[-1].strip())
    if fmt == CSV:
        return scan_csv(spark, path, infer=infer)
    if fmt == PARQUET:
        return scan_parquet(spark, path)
    raise ValueError(f"unsupported file format: {path}")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a scanned Parquet source as stored: by file name, then by place in the file."""
    order = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    return df.select("*", *order).orderBy("__file", "__row").limit(n).drop("__file", "__row")


def route_source_files(manifest: DataFrame) -> DataFrame:
    """One row per listed file: file_id, file_name, target_table and its read format."""
    return manifest.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        file_name_of("url").alias("file_name"),
        F.col("target_table"),
    ).select("file_id", "file_name", "target_table", format_of("file_name").alias("format"))


def plan_ingest(manifest: DataFrame) -> DataFrame:
    """Per (target_table, format): distinct files, listed rows and their known total size.

    A file is identified by its URL with surrounding white space removed, so a file listed
    twice is planned once. Pre-aggregating per file keeps the second aggregation tiny.
    """
    url = F.regexp_replace(F.col("url"), r"^\s+|\s+$", "")
    per_file = (
        manifest.select(
            F.col("target_table"),
            url.alias("file"),
            format_of(file_name_of("url")).alias("format"),
            F.col("size_bytes"),
        )
        .groupBy("target_table", "format", "file")
        .agg(F.count(F.lit(1)).alias("listed"), F.max("size_bytes").alias("size_bytes"))
    )
    return per_file.groupBy("target_table", "format").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("listed").cast("bigint").alias("listed_rows"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
    )
