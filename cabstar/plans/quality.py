"""Data-quality jobs over staged rows and fact trips.

They explain what the fact load keeps and drops: code censuses before filtering, counts and
rows of rejected trips by reason, exact repeats, per-column profiles and the spellings of
missing values in text files. All are single-scan aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.expressions import round_half_even_int
from cabstar.operators.dimensions import PAYMENT_TYPE_SEED, RATE_CODE_SEED, VENDOR_SEED
from cabstar.operators.trips import GREEN, VALID, YELLOW, Feed, classified_trips, repeats_together
from cabstar.plans.inputs import TripSources, read_table
from cabstar.schemas import FACT_MEASURES, GREEN_STAGING, TRIP_COLUMNS, YELLOW_STAGING
from cabstar.sources.staging import is_text_source, stage_file_rows

# Seeded codes a raw code is checked against (the unknown member -1 is not a source code).
SEEDED_CODES = {
    "vendor": sorted(k for k, *_ in VENDOR_SEED if k != -1),
    "payment_type": sorted(k for k, *_ in PAYMENT_TYPE_SEED if k != -1),
    "rate_code": sorted(k for k, *_ in RATE_CODE_SEED if k != -1),
}


def code_columns() -> dict[str, F.Column]:
    """The code each staged column carries, by code name; rate codes rounded half to even."""
    return {
        "vendor": F.col("vendorid"),
        "rate_code": round_half_even_int("ratecodeid"),
        "payment_type": F.col("payment_type"),
        "pickup_location": F.col("pulocationid"),
        "dropoff_location": F.col("dolocationid"),
    }


def code_counts(staged: DataFrame, feed: str) -> DataFrame:
    """Rows per (code_name, code) of one staged feed, NULL codes included, in one scan."""
    pairs = F.array(*[F.struct(F.lit(n).alias("code_name"), c.cast("int").alias("code")) for n, c in code_columns().items()])
    return (
        staged.select(F.explode(pairs).alias("p"))
        .groupBy(F.lit(feed).alias("feed"), "p.code_name", "p.code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def observed_codes_report(yellow: DataFrame, green: DataFrame, lookup: DataFrame) -> DataFrame:
    counts = code_counts(yellow, "yellow").unionByName(code_counts(green, "green"))
    zone_ids = lookup.select(F.col("locationid").cast("int").alias("code"), F.lit(True).alias("in_lookup")).distinct()
    flagged = counts.join(zone_ids, "code", "left")
    seeded = F.lit(False)
    for name, codes in SEEDED_CODES.items():
        seeded = F.when(F.col("code_name") == name, F.col("code").isin(codes)).otherwise(seeded)
    is_location = F.col("code_name").isin("pickup_location", "dropoff_location")
    in_dim = (
        F.when(F.col("code").isNull(), F.lit(None).cast("boolean"))
        .when(is_location, F.coalesce(F.col("in_lookup"), F.lit(False)))
        .otherwise(seeded)
    )
    return flagged.select("feed", "code_name", "code", "rows", in_dim.alias("in_dimension"))


def observed_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per code value of each staged feed, flagged when outside seeds and lookup."""
    src = TripSources.from_folder(spark, folder)
    return observed_codes_report(src.staged_yellow(), src.staged_green(), src.staged_lookup())


def _per_source(spark: SparkSession, folder: str) -> list[tuple[str, Feed, DataFrame]]:
    out = []
    for name in ("yellow_tripdata", "yellow_tripdata_text"):
        raw = read_table(spark, folder, name)
        out.append((name, YELLOW, stage_file_rows(raw, YELLOW_STAGING, text=is_text_source(raw), source=name)))
    raw = read_table(spark, folder, "green_tripdata")
    out.append(("green_tripdata", GREEN, stage_file_rows(raw, GREEN_STAGING, text=is_text_source(raw), source="green_tripdata")))
    return out


def classified_report(sources: list[tuple[str, Feed, DataFrame]]) -> DataFrame:
    """Every staged row with its source table, first failed rule (or 'valid') and trip columns."""
    out = None
    for name, feed, staged in sources:
        c = classified_trips(staged, feed, name)
        out = c if out is None else out.unionByName(c)
    return out


def invalid_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per taxi type by the first validity rule they fail ('valid' when none)."""
    rows = classified_report(_per_source(spark, folder))
    return rows.groupBy("taxi_type_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def pickup_month_report(classified: DataFrame) -> DataFrame:
    """Staged rows and valid rows per source table and pickup month ('yyyy-MM', NULL when the
    pickup time is missing), to spot rows outside the period a file is meant to cover."""
    return classified.groupBy(
        "source_table", F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason") == VALID).alias("valid_rows"))


def pickup_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and valid rows per source table and pickup month."""
    return pickup_month_report(classified_report(_per_source(spark, folder)))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason") != VALID).select("source_table", "reason", *TRIP_COLUMNS)


def duplicates_report(trips: DataFrame) -> DataFrame:
    """Exact repeats among trips per taxi type (NULL equals NULL), never removed."""
    groups = repeats_together(trips).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("taxi_type_id").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
    )


def duplicate_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, distinct trips, repeated groups and extra copies per taxi type."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return duplicates_report(src.trip_rows())


def profile_report(trips: DataFrame, measures=FACT_MEASURES) -> DataFrame:
    """NULL count, min, max and mean of each measure per taxi type, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        c = F.col(m).cast("double")
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__nulls"),
            F.min(c).alias(f"{m}__min"),
            F.max(c).alias(f"{m}__max"),
            F.avg(c).alias(f"{m}__mean"),
        ]
    wide = trips.groupBy("taxi_type_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("column_name"),
                F.col(f"{m}__nulls").alias("null_rows"),
                F.col(f"{m}__min").alias("min_value"),
                F.col(f"{m}__max").alias("max_value"),
                F.col(f"{m}__mean").alias("mean_value"),
            )
            for m in measures
        ]
    )
    return wide.select("taxi_type_id", "rows", F.explode(rows).alias("m")).select(
        "taxi_type_id", "m.column_name", "rows", "m.null_rows", "m.min_value", "m.max_value", "m.mean_value"
    )


def fact_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi type and measure: rows, NULL rows, minimum, maximum and mean."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return profile_report(src.trip_rows())


# Charges that make up a trip's total; optional ones count as 0 when missing.
CORE_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")
OPTIONAL_CHARGES = ("congestion_surcharge", "airport_fee", "ehail_fee")


def fare_reconciliation_report(trips: DataFrame) -> DataFrame:
    """Per taxi type: trips whose charges add up to the total exactly (in cents), those that
    do not, those that cannot be checked (a core charge or the total missing), and the summed
    absolute difference of the unbalanced ones."""
    parts = [F.col(c).cast("decimal(18,2)") for c in CORE_CHARGES] + [
        F.coalesce(F.col(c).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")) for c in OPTIONAL_CHARGES
    ]
    charges = parts[0]
    for p in parts[1:]:
        charges = charges + p
    total = F.col("total_amount").cast("decimal(18,2)")
    diff = F.abs(total - charges)
    known = charges.isNotNull() & total.isNotNull()
    return trips.groupBy("taxi_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(known & (diff == 0)).alias("balanced"),
        F.count_if(known & (diff != 0)).alias("unbalanced"),
        F.count_if(~known).alias("unchecked"),
        F.coalesce(F.sum(F.when(known, diff)), F.lit(0)).cast("decimal(18,2)").alias("imbalance"),
    )


def fare_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each fact trip's total equals the sum of its charges, per taxi type."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return fare_reconciliation_report(src.trip_rows())


# The spellings that the trip files are known to use; staging knows further ones.
USUAL_SPELLINGS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan")


def missing_spellings_report(raw_text: DataFrame, tokens=USUAL_SPELLINGS) -> DataFrame:
    """How often each missing-value spelling occurs as a whole value in each column."""
    tokens = list(tokens)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias("spelling"))
            for c in raw_text.columns
        ]
    )
    return (
        raw_text.select(F.explode(cells).alias("cell"))
        .where(F.col("cell.spelling").isNotNull())
        .groupBy("cell.column_name", "cell.spelling")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def missing_value_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Census of missing-value spellings per column of the comma-separated yellow file."""
    return missing_spellings_report(read_table(spark, folder, "yellow_tripdata_text"))
