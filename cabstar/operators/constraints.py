"""Constraint checks: NOT NULL, text lengths, primary keys and foreign keys.

Each check returns a small report DataFrame; :func:`violations` turns reports into a list of
problems and :class:`ConstraintViolation` is raised by the loaders when it is not empty.
Every table is scanned once per check, reading only the columns involved; key checks are
aggregates, so a repeated key is counted map-side rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from cabstar.schemas import FACT_TRIPS, TableSpec
from cabstar.session import work_root
from cabstar.sources.staging import cut_trailing_spaces


class ConstraintViolation(RuntimeError):
    """A table failed its declared rules; nothing was written or published."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


NOT_NULL_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("column_name", StringType()), StructField("null_rows", LongType())]
)
LENGTH_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("max_length", IntegerType()),
        StructField("longest", IntegerType()),
        StructField("too_long", LongType()),
    ]
)
KEY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("key_column", StringType()),
        StructField("duplicate_keys", LongType()),
        StructField("null_keys", LongType()),
    ]
)
ORPHAN_SCHEMA = StructType(
    [
        StructField("fk_column", StringType()),
        StructField("dim_table", StringType()),
        StructField("orphan_rows", LongType()),
        StructField("orphan_values", ArrayType(IntegerType())),
    ]
)


def _union(spark: SparkSession, frames: list[DataFrame], schema: StructType) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for f in frames:
        out = out.unionByName(f)
    return out


def not_null_report(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """One row per declared NOT NULL column: (table_name, column_name, null_rows)."""
    frames = []
    for name, (df, spec) in tables.items():
        cols = spec.not_null_columns
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in cols])
        frames.append(counts.select(F.lit(name).alias("table_name"), F.explode(stacked).alias("r")).select("table_name", "r.*"))
    return _union(spark, frames, NOT_NULL_SCHEMA)


def length_report(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """One row per bounded text column: limit, longest value and values still too long.

    Lengths count characters after trailing spaces beyond the limit are cut.
    """
    frames = []
    for name, (df, spec) in tables.items():
        limits = spec.length_limits
        if not limits:
            continue
        aggs = []
        for c, n in limits.items():
            length = F.length(cut_trailing_spaces(F.col(c), n))
            aggs += [F.max(length).alias(f"{c}__longest"), F.count_if(length > n).alias(f"{c}__too_long")]
        wide = df.agg(*aggs)
        stacked = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(n).cast("int").alias("max_length"),
                    F.col(f"{c}__longest").cast("int").alias("longest"),
                    F.col(f"{c}__too_long").cast("bigint").alias("too_long"),
                )
                for c, n in limits.items()
            ]
        )
        frames.append(wide.select(F.lit(name).alias("table_name"), F.explode(stacked).alias("r")).select("table_name", "r.*"))
    return _union(spark, frames, LENGTH_SCHEMA)


def key_report(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """One row per table with a primary key: distinct repeated key values and NULL keys.

    Keys are counted in blocks of neighbouring values. Each task marks the keys it sees in one bitmap per block, so bitmaps are
    exchanged instead of keys. A block with more keys than marks holds a repeated key, and only the keys of such blocks are
    then counted one by one.
    """
    keyed = [(name, df, spec) for name, (df, spec) in tables.items() if spec.key is not None]
    if not keyed:
        return spark.createDataFrame([], KEY_SCHEMA)
    keys = reduce(
        DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), F.col(spec.key).cast("bigint").alias("key")) for name, df, spec in keyed]
    )
    work_root(spark)  # sees to a folder for the checkpoint
    blocks = key_blocks(keys).checkpoint()
    nulls = blocks.where("block IS NULL").select("table_name", F.col("n").alias("null_keys"))
    crowded = blocks.where("block IS NOT NULL AND n > marks").select("table_name", "block")
    if crowded.isEmpty():
        repeated = spark.createDataFrame([], "table_name string, duplicate_keys bigint")
    else:
        suspects = keys.withColumn("block", F.bitmap_bucket_number("key")).join(crowded, ["table_name", "block"], "left_semi")
        counts = suspects.groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("n"))
        repeated = counts.where("n > 1").groupBy("table_name").agg(F.count(F.lit(1)).alias("duplicate_keys"))
    names = spark.createDataFrame([(name, spec.key) for name, _, spec in keyed], "table_name string, key_column string")
    return names.join(repeated, "table_name", "left").join(nulls, "table_name", "left").select(
        "table_name",
        "key_column",
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
    )


def key_blocks(keys: DataFrame) -> DataFrame:
    """For each table and block of neighbouring keys: its rows ``n`` and its different keys ``marks``; NULL keys are a block of their own."""
    return keys.groupBy("table_name", F.bitmap_bucket_number("key").alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("key"))).alias("marks")
    )


def value_rules_report(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """NOT NULL and length rules of every table from one aggregation per table.

    Rows: (table_name, column_name, rule, bad_rows) with rule 'not_null' or 'max_length <n>'.
    """
    frames = []
    for name, (df, spec) in tables.items():
        rules = []
        for c in spec.not_null_columns:
            rules.append((c, "NULL rows", F.count_if(F.col(c).isNull())))
        for c, n in spec.length_limits.items():
            rules.append((c, f"values longer than {n}", F.count_if(F.length(cut_trailing_spaces(F.col(c), n)) > n)))
        if not rules:
            continue
        wide = df.agg(*[agg.alias(f"r{i}") for i, (_, _, agg) in enumerate(rules)])
        stacked = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").cast("bigint").alias("bad_rows"))
                for i, (c, rule, _) in enumerate(rules)
            ]
        )
        frames.append(wide.select(F.lit(name).alias("table_name"), F.explode(stacked).alias("r")).select("table_name", "r.*"))
    return _union(
        spark, frames, StructType([*NOT_NULL_SCHEMA.fields[:2], StructField("rule", StringType()), StructField("bad_rows", LongType())])
    )


def orphan_report(
    spark: SparkSession, fact: DataFrame, dimensions: Mapping[str, DataFrame], spec: TableSpec = FACT_TRIPS
) -> DataFrame:
    """One row per foreign key: fact rows whose non-NULL value has no member, and the values.

    Rows are counted by combinations of keys: those into the same dimension together, and all other keys together. These are few, so
    only they are taken apart into (column, value) pairs and compared with the (small) dimension keys.
    """
    refs = spec.references
    by_dim: dict[str, list[str]] = {}
    for c, d in refs.items():
        by_dim.setdefault(d, []).append(c)
    together = [cols for cols in by_dim.values() if len(cols) > 1] + [[c for cols in by_dim.values() if len(cols) == 1 for c in cols]]
    dim_of = F.create_map(*[x for c, d in refs.items() for x in (F.lit(c), F.lit(d))])

    def pairs(cols: list[str]) -> DataFrame:
        counts = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        return counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("fk_column"), F.col(c).cast("int").alias("value")) for c in cols])).alias("p"), "rows")

    used = (
        reduce(DataFrame.unionByName, [pairs(cols) for cols in together if cols])
        .where(F.col("p.value").isNotNull())
        .groupBy("p.fk_column", "p.value")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("dim_table", dim_of[F.col("fk_column")])
    )
    # Each dimension once, even when two key columns (pickup and dropoff) refer to it.
    members = None
    for dim in dict.fromkeys(refs.values()):
        key = dimensions[dim].columns[0]
        m = dimensions[dim].select(F.lit(dim).alias("dim_table"), F.col(key).cast("int").alias("value"))
        members = m if members is None else members.unionByName(m)
    orphans = used.join(members.distinct(), ["dim_table", "value"], "left_anti")
    per_column = orphans.groupBy("fk_column").agg(
        F.sum("rows").cast("bigint").alias("orphan_rows"), F.sort_array(F.collect_list("value")).alias("orphan_values")
    )
    columns = spark.createDataFrame([(c, d) for c, d in refs.items()], "fk_column string, dim_table string")
    return columns.join(per_column, "fk_column", "left").select(
        "fk_column",
        "dim_table",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", F.array().cast("array<int>")).alias("orphan_values"),
    )


def violations(
    not_null: DataFrame | None = None,
    lengths: DataFrame | None = None,
    keys: DataFrame | None = None,
    orphans: DataFrame | None = None,
    value_rules: DataFrame | None = None,
) -> list[str]:
    """Human-readable problems found in check reports.

    All reports are filtered to their failing rows and unioned, so the checks run as one
    Spark job; only the (few) problem lines reach the driver.
    """
    parts = []
    if not_null is not None:
        parts.append(
            not_null.where(F.col("null_rows") > 0).select(
                F.format_string("%s.%s: %d NULL rows", "table_name", "column_name", "null_rows").alias("problem")
            )
        )
    if lengths is not None:
        parts.append(
            lengths.where(F.col("too_long") > 0).select(
                F.format_string("%s.%s: %d values longer than %d", "table_name", "column_name", "too_long", "max_length").alias("problem")
            )
        )
    if value_rules is not None:
        parts.append(
            value_rules.where(F.col("bad_rows") > 0).select(
                F.format_string("%s.%s: %d %s", "table_name", "column_name", "bad_rows", "rule").alias("problem")
            )
        )
    if keys is not None:
        parts.append(
            keys.where((F.col("duplicate_keys") > 0) | (F.col("null_keys") > 0)).select(
                F.format_string("%s.%s: %d repeated keys, %d NULL keys", "table_name", "key_column", "duplicate_keys", "null_keys").alias("problem")
            )
        )
    if orphans is not None:
        parts.append(
            orphans.where(F.col("orphan_rows") > 0).select(
                F.format_string(
                    "%s -> %s: %d orphan rows, %d values, among them %s",
                    "fk_column",
                    "dim_table",
                    "orphan_rows",
                    F.size("orphan_values"),
                    F.slice("orphan_values", 1, 20).cast("string"),
                ).alias("problem")
            )
        )
    if not parts:
        return []
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return sorted(r.problem for r in found.collect())


def require_valid(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> None:
    """Raise :class:`ConstraintViolation` unless NOT NULL, length and key rules hold."""
    problems = violations(value_rules=value_rules_report(spark, tables), keys=key_report(spark, tables))
    if problems:
        raise ConstraintViolation(problems)
