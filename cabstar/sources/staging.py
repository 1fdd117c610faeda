"""Conforming raw trip and zone files to the staging tables.

Raw files arrive with mixed-case names, feed-specific column orders, NaN for missing
numbers and, in text files, several spellings of "missing". Staging lower-cases names,
matches columns **by name**, turns NaN and the missing-value spellings into NULL and casts
every column to its declared type with ANSI casts, so an unknown column or an unparseable
value fails the load instead of writing wrong rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from cabstar.functions.expressions import MISSING_TOKENS, nan_to_null, round_half_up_int
from cabstar.schemas import GREEN_STAGING, YELLOW_STAGING, ZONE_LOOKUP_STAGING, TableSpec


class SchemaMismatch(ValueError):
    """A source column that the target table does not declare."""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide raise."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise SchemaMismatch(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def normalize_missing(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """NaN in floating columns and the missing-value ``tokens`` in text columns become NULL."""
    tokens = list(tokens)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        elif isinstance(field.dataType, StringType) and tokens:
            c = F.when(~c.isin(tokens), c)
        out.append(c.alias(field.name))
    return df.select(*out)


def _convert(c: Column, source, target: str) -> Column:
    """Cast one column from its source type to the declared ``target`` type."""
    if target == "int":
        if isinstance(source, StringType):
            # Text such as '2' or '2.0' is parsed as a number first, then rounded.
            return round_half_up_int(c.cast("double"))
        if isinstance(source, (DoubleType, FloatType, DecimalType)):
            return round_half_up_int(c)
        return c.cast("int")
    if target == "double":
        return nan_to_null(c.cast("double"))
    if target.startswith("decimal"):
        # Cast on the value's shortest decimal spelling, half away from zero; overflow fails.
        return c.cast(target)
    if target == "timestamp_ntz":
        return c.cast("timestamp_ntz")
    if target == "string":
        return c if isinstance(source, StringType) else c.cast("string")
    return c.cast(target)


def _strict(c: Column, converted: Column, source, column) -> Column:
    """``converted``, failing where a value was lost: sessions without ANSI casts turn bad values into NULL."""
    lost = c.isNotNull() & converted.isNull()
    if isinstance(source, (DoubleType, FloatType)):
        lost = lost & ~F.isnan(c)
    elif isinstance(source, StringType) and column.dtype == "double":
        lost = lost & (F.lower(F.trim(c)) != "nan")
    if column.dtype == "int":  # such sessions also cut numbers that are too large
        lost = lost | (F.abs(c.cast("double")) >= 2**31)
    message = F.concat(F.lit(f"column {column.name}: not a value of type {column.dtype}: "), c.cast("string"))
    return F.when(lost, F.raise_error(message).cast(column.dtype)).otherwise(converted)


def conform(df: DataFrame, spec: TableSpec, source: str = "source") -> DataFrame:
    """Project ``df`` onto ``spec``: match names, cast types, NULL-fill absent columns.

    The input must already have lower-case names. A column the table does not declare
    raises :class:`SchemaMismatch` before anything is written.
    """
    declared = set(spec.column_names)
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise SchemaMismatch(f"{source}: columns not in {spec.qualified_name}: {unknown}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for column in spec.columns:
        if column.name in types:
            c = F.col(column.name)
            if types[column.name].simpleString() != column.dtype or column.dtype == "double":
                converted = _convert(c, types[column.name], column.dtype)
                c = converted if types[column.name].simpleString() == column.dtype else _strict(c, converted, types[column.name], column)
        else:
            c = F.lit(None).cast(column.dtype)
        out.append(c.alias(column.name))
    return df.select(*out)


def stage_file_rows(
    df: DataFrame, spec: TableSpec, text: bool = False, source: str = "source", tokens=MISSING_TOKENS
) -> DataFrame:
    """Raw rows of one source file -> rows of the staging table ``spec``.

    Text sources (every field a string) also map the missing-value spellings to NULL;
    typed sources only map NaN, so a literal 'N/A' in a typed text column stays text.
    """
    df = lowercase_columns(df)
    if text:
        df = normalize_missing(df, tokens)
    else:
        df = normalize_missing(df, ())
    return conform(df, spec, source)


def is_text_source(df: DataFrame) -> bool:
    """True when every column is a string, as read from comma-separated text."""
    return all(isinstance(f.dataType, StringType) for f in df.schema.fields)


def stage_yellow(*sources: DataFrame) -> DataFrame:
    """Staged yellow rows from any number of yellow sources, typed or text, in one union."""
    staged = [stage_file_rows(s, YELLOW_STAGING, text=is_text_source(s), source="yellow") for s in sources]
    return _union_all(staged)


def stage_green(*sources: DataFrame) -> DataFrame:
    """Staged green rows; the feed has no airport fee column, which is NULL-filled."""
    staged = [stage_file_rows(s, GREEN_STAGING, text=is_text_source(s), source="green") for s in sources]
    return _union_all(staged)


def cut_trailing_spaces(c: Column, limit: int) -> Column:
    """Cut trailing spaces that take a value beyond ``limit`` characters, as CHAR/VARCHAR do."""
    return F.when(
        (F.length(c) > limit) & (F.length(F.rtrim(c)) <= limit), F.substring(c, 1, limit)
    ).otherwise(c)


def stage_zone_lookup(df: DataFrame) -> DataFrame:
    """Staged zone lookup: lower-case names, INT ids, text kept exactly as stored.

    Only trailing spaces beyond a column's limit are cut; the key, NOT NULL and length
    rules are checked by :func:`cabstar.operators.constraints.require_valid` before writing.
    """
    staged = stage_file_rows(df, ZONE_LOOKUP_STAGING, text=is_text_source(df), source="zone lookup", tokens=())
    limits = ZONE_LOOKUP_STAGING.length_limits
    return staged.select(
        *[cut_trailing_spaces(F.col(c), limits[c]).alias(c) if c in limits else F.col(c) for c in staged.columns]
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
