"""Reports over the trip fact.

Every report aggregates fact trips on their integer keys first (with map-side partial
aggregation, so a hot zone or date never lands whole in one task) and only then joins
dimension names onto the small aggregate. No trip-level join depends on a dimension's size.

Each ``*_report`` function takes DataFrames; each job function takes ``(spark, folder)``
where ``folder`` holds the raw tables (see :mod:`cabstar.plans.inputs`).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.functions.expressions import calendar_date, minutes_between, money_sum, ntz_literal
from cabstar.operators import dimensions as dims
from cabstar.operators.trips import GREEN, valid_trips
from cabstar.plans.inputs import TripSources


def _revenue_sum(c: str) -> F.Column:
    """Re-sum of an already exact DECIMAL revenue column."""
    return F.sum(c).cast("decimal(18,2)")


# -- taxi type and borough ------------------------------------------------------------


def revenue_by_type_borough_report(trips: DataFrame, taxi_types: DataFrame, locations: DataFrame) -> DataFrame:
    per_zone = trips.groupBy("taxi_type_id", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    named = per_zone.join(F.broadcast(taxi_types), "taxi_type_id", "left").join(
        locations.select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough")),
        "pickup_location_id",
        "left",
    )
    return named.groupBy("taxi_type_name", "pickup_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"), _revenue_sum("revenue").alias("revenue")
    )


def trips_revenue_by_type_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and exact revenue per taxi type name and pickup borough."""
    src = TripSources.from_folder(spark, folder)
    return revenue_by_type_borough_report(src.trip_rows(), dims.dim_taxi_type(spark), src.location_members())


# -- calendar -------------------------------------------------------------------------


def daily_by_taxi_type_report(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = trips.groupBy(calendar_date("pickup_datetime").alias("pickup_date"), "taxi_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
    )
    cal = calendar.select(F.col("date").alias("pickup_date"), "day_of_week", "is_weekend")
    return daily.join(F.broadcast(cal), "pickup_date", "left").select(
        "pickup_date", "taxi_type_id", "trips", "revenue", "mean_distance", "day_of_week", "is_weekend"
    )


def daily_trips_by_taxi_type(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup date and taxi type, with calendar attributes."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return daily_by_taxi_type_report(src.trip_rows(), dims.dim_date(spark))


def weekend_vs_weekday_report(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = trips.groupBy("taxi_type_id", calendar_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    cal = calendar.select(F.col("date").alias("pickup_date"), "is_weekend")
    flagged = daily.join(F.broadcast(cal), "pickup_date", "left")
    return flagged.groupBy("taxi_type_id", "is_weekend").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        _revenue_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        (F.sum("trips") / F.count(F.lit(1))).cast("double").alias("trips_per_day"),
    )


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday demand per taxi type; dates outside the calendar form a NULL group."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return weekend_vs_weekday_report(src.trip_rows(), dims.dim_date(spark))


def outside_calendar_report(trips: DataFrame, start=dims.CALENDAR_START, end=dims.CALENDAR_END) -> DataFrame:
    # The calendar is exactly [start, end]; a range filter on the timestamp reaches the scan.
    d = calendar_date("pickup_datetime")
    outside = trips.where((d < F.lit(start)) | (d > F.lit(end)))
    return outside.groupBy("taxi_type_id", F.year("pickup_datetime").alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )


def trips_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup date has no calendar row, per taxi type and pickup year."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return outside_calendar_report(src.trip_rows())


def hourly_profile_report(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type_id", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def hourly_pickup_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and mean distance per taxi type and wall-clock pickup hour."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return hourly_profile_report(src.trip_rows())


def monthly_by_vendor_report(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    monthly = trips.groupBy(
        F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month"), "vendor_id"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        money_sum("tip_amount").alias("tips"),
    )
    named = monthly.join(F.broadcast(vendors), "vendor_id", "left")
    return named.groupBy("pickup_year", "pickup_month", "vendor_name").agg(
        F.sum("trips").cast("bigint").alias("trips"), _revenue_sum("revenue").alias("revenue"), _revenue_sum("tips").alias("tips")
    )


def monthly_revenue_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and tips per pickup year, month and vendor name."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return monthly_by_vendor_report(src.trip_rows(), dims.dim_vendor(spark))


def daily_pickups_by_zone_report(trips: DataFrame) -> DataFrame:
    return trips.groupBy(calendar_date("pickup_datetime").alias("pickup_date"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )


def daily_pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup date and pickup zone."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return daily_pickups_by_zone_report(src.trip_rows())


# -- zones ----------------------------------------------------------------------------


def _attrs(locations: DataFrame, role: str, *cols: str) -> DataFrame:
    return locations.select(
        F.col("location_id").alias(f"{role}_location_id"), *[F.col(c).alias(f"{role}_{c}") for c in cols]
    )


def zone_flows_report(trips: DataFrame, locations: DataFrame) -> DataFrame:
    pairs = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg(minutes_between("pickup_datetime", "dropoff_datetime")).alias("mean_minutes"),
    )
    return (
        pairs.join(_attrs(locations, "pickup", "borough"), "pickup_location_id", "left")
        .join(_attrs(locations, "dropoff", "borough"), "dropoff_location_id", "left")
        .select(
            "pickup_location_id", "dropoff_location_id", "trips", "revenue", "mean_minutes", "pickup_borough", "dropoff_borough"
        )
    )


def zone_to_zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup-to-dropoff zone pair, with boroughs."""
    src = TripSources.from_folder(spark, folder)
    return zone_flows_report(src.trip_rows(), src.location_members())


def borough_pair_report(trips: DataFrame, locations: DataFrame) -> DataFrame:
    pairs = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(minutes_between("pickup_datetime", "dropoff_datetime")).alias("minutes"),
        F.sum("trip_distance").alias("distance"),
        F.count("trip_distance").alias("distance_rows"),
    )
    named = pairs.join(_attrs(locations, "pickup", "borough"), "pickup_location_id", "left").join(
        _attrs(locations, "dropoff", "borough"), "dropoff_location_id", "left"
    )
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        (F.sum("minutes") / F.sum("trips")).alias("mean_minutes"),
        (F.sum("distance") / F.sum("distance_rows")).alias("mean_distance"),
    )


def trip_duration_by_borough_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration and distance per pickup and dropoff borough pair."""
    src = TripSources.from_folder(spark, folder)
    return borough_pair_report(src.trip_rows(), src.location_members())


def top_zones_report(trips: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    per_zone = trips.groupBy(F.col("pickup_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("trips"))
    members = locations.where(F.col("borough").isNotNull()).select("location_id", "borough", "zone")
    ranked = per_zone.join(members, "location_id").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("borough").orderBy(F.col("trips").desc(), F.col("location_id").asc())),
    )
    return ranked.where(F.col("rank") <= k).select(
        "borough", F.col("rank").cast("int"), "location_id", "zone", "trips"
    )


def top_pickup_zones_per_borough(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough."""
    src = TripSources.from_folder(spark, folder)
    return top_zones_report(src.trip_rows(), src.location_members(), k)


def airport_report(trips: DataFrame, locations: DataFrame, service_zone: str = "Airports") -> DataFrame:
    pairs = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.sum(F.coalesce(F.col("airport_fee"), F.lit(0.0))).alias("airport_fees"),
    )
    airports = locations.where(F.col("service_zone") == service_zone).select(
        F.col("location_id").alias("pickup_location_id")
    )
    named = pairs.join(airports, "pickup_location_id", "left_semi").join(
        _attrs(locations, "dropoff", "borough"), "dropoff_location_id", "left"
    )
    return named.groupBy("pickup_location_id", "dropoff_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        _revenue_sum("revenue").alias("revenue"),
        F.sum("airport_fees").alias("airport_fees"),
    )


def airport_pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pickups per pickup zone and dropoff borough, with airport fees collected."""
    src = TripSources.from_folder(spark, folder)
    return airport_report(src.trip_rows(), src.location_members())


def zone_usage_report(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    # One scan: each trip contributes its pickup and its dropoff id.
    uses = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(True).alias("pickup")),
                F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(False).alias("pickup")),
            )
        ).alias("u")
    ).select("u.*")
    counts = uses.groupBy("location_id").agg(
        F.count_if(F.col("pickup")).alias("pickups"), F.count_if(~F.col("pickup")).alias("dropoffs")
    )
    return dim_location.join(counts, "location_id", "left").select(
        "location_id",
        "borough",
        "zone",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
    )


def zone_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and dropoffs per location member, members without trips included."""
    src = TripSources.from_folder(spark, folder)
    return zone_usage_report(src.trip_rows(), src.dim_location())


def distinct_routes_report(trips: DataFrame, locations: DataFrame, rsd: float = 0.01) -> DataFrame:
    pairs = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("trips"))
    named = pairs.join(_attrs(locations, "pickup", "borough"), "pickup_location_id", "left")
    return named.groupBy("pickup_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.approx_count_distinct(F.xxhash64("pickup_location_id", "dropoff_location_id"), rsd).cast("double").alias(
            "distinct_routes_estimate"
        ),
    )


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct zone pairs per pickup borough."""
    src = TripSources.from_folder(spark, folder)
    return distinct_routes_report(src.trip_rows(), src.location_members())


# -- codes ----------------------------------------------------------------------------


def payment_mix_report(trips: DataFrame, vendors: DataFrame, payment_types: DataFrame) -> DataFrame:
    per_code = trips.groupBy("vendor_id", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    pt = payment_types.select(F.col("payment_type_id").alias("payment_type"), F.col("payment_type").alias("payment_type_name"))
    named = per_code.join(F.broadcast(vendors), "vendor_id", "left").join(F.broadcast(pt), "payment_type", "left")
    mix = named.groupBy("vendor_name", "payment_type_name").agg(
        F.sum("trips").cast("bigint").alias("trips"), _revenue_sum("revenue").alias("revenue")
    )
    vendor_total = F.sum("trips").over(Window.partitionBy("vendor_name"))
    return mix.select("vendor_name", "payment_type_name", "trips", (F.col("trips") / vendor_total).alias("share"), "revenue")


def payment_mix_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each payment type in each vendor's trips, with revenue."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return payment_mix_report(src.trip_rows(), dims.dim_vendor(spark), dims.dim_payment_type(spark))


def tip_rate_report(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    paid = F.col("fare_amount") > 0
    per_code = trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"),
        F.sum(F.when(paid, F.col("tip_amount"))).alias("paid_tips"),
        F.sum(F.when(paid, F.col("fare_amount"))).alias("paid_fares"),
        F.count_if(paid).alias("paid_trips"),
    )
    pt = payment_types.select(F.col("payment_type_id").alias("payment_type"), F.col("payment_type").alias("payment_type_name"))
    named = per_code.join(F.broadcast(pt), "payment_type", "left")
    out = named.groupBy("payment_type_name").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("tips").alias("tips"),
        F.sum("fares").alias("fares"),
        F.sum("paid_tips").alias("paid_tips"),
        F.sum("paid_fares").alias("paid_fares"),
        F.sum("paid_trips").alias("paid_trips"),
    )
    return out.select(
        "payment_type_name",
        "trips",
        "tips",
        "fares",
        F.when(F.col("paid_trips") > 0, F.col("paid_tips") / F.col("paid_fares")).alias("tip_rate"),
    )


def tip_rate_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tips relative to fares (over trips with a positive fare) per payment type."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return tip_rate_report(src.trip_rows(), dims.dim_payment_type(spark))


def rate_code_report(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    per_code = trips.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg("fare_amount").alias("mean_fare"),
    )
    return per_code.join(rate_codes, "rate_code_id", "left").select(
        "rate_code_id", "rate_code_name", "trips", "revenue", "mean_distance", "mean_fare"
    )


def rate_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, mean distance and fare per rate code, placeholders included."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return rate_code_report(src.trip_rows(), src.dim_rate_code())


def store_forward_report(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type_id", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("store_and_fwd_flag")).alias("stored"),
        (F.count_if(F.col("store_and_fwd_flag")) / F.count(F.lit(1))).alias("share"),
    )


def store_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips held in memory before sending, per taxi type and vendor."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return store_forward_report(src.trip_rows())


def green_trip_type_report(green_trips: DataFrame) -> DataFrame:
    return green_trips.groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("ehail_fee").alias("ehail_trips"),
        money_sum("ehail_fee").alias("ehail_fees"),
        money_sum("total_amount").alias("revenue"),
    )


def green_trip_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid green trips per trip type, with e-hail fee use."""
    src = TripSources.from_folder(spark, folder, yellow=(), lookup=False)
    return green_trip_type_report(valid_trips(src.staged_green(), GREEN))


# -- subtotals ------------------------------------------------------------------------

CUBE_ATTRIBUTES = ("pickup_month", "taxi_type_name", "pickup_borough", "payment_type_name")


def revenue_cube_report(trips: DataFrame, taxi_types: DataFrame, locations: DataFrame, payment_types: DataFrame) -> DataFrame:
    month = F.trunc(calendar_date("pickup_datetime"), "month").alias("pickup_month")
    per_code = trips.groupBy(month, "taxi_type_id", "pickup_location_id", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue"), money_sum("tip_amount").alias("tips")
    )
    pt = payment_types.select(F.col("payment_type_id").alias("payment_type"), F.col("payment_type").alias("payment_type_name"))
    named = (
        per_code.join(F.broadcast(taxi_types), "taxi_type_id", "left")
        .join(_attrs(locations, "pickup", "borough"), "pickup_location_id", "left")
        .join(F.broadcast(pt), "payment_type", "left")
    )
    # A subtotal's missing attributes and a real NULL look alike; grouping() tells them apart.
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_ATTRIBUTES])
    cube = named.cube(*CUBE_ATTRIBUTES).agg(
        grouped_by.alias("grouped_by"),
        F.sum("trips").cast("bigint").alias("trips"),
        *[F.coalesce(_revenue_sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("revenue", "tips")],
    )
    # Without any trip the grand total would still be a row.
    return cube.where(F.col("trips") > 0).select("grouped_by", *CUBE_ATTRIBUTES, "trips", "revenue", "tips")


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and tips with subtotals for every combination of month, taxi type, pickup borough and payment type."""
    src = TripSources.from_folder(spark, folder)
    return revenue_cube_report(src.trip_rows(), dims.dim_taxi_type(spark), src.location_members(), dims.dim_payment_type(spark))


# -- trips under way ------------------------------------------------------------------

MARK_MINUTES = 15


def under_way_report(trips: DataFrame, minutes: int = MARK_MINUTES) -> DataFrame:
    """Trips under way at each mark of ``minutes`` minutes, counted by their starts and ends.

    A trip adds one at its first mark and takes it off at the first mark that it no longer reaches. The running sum over
    these changes is the number under way, and it holds until the next change. So a trip costs two rows, however long it
    lasts, and the running sum sees one row for each mark with a change, however many trips there are.
    """
    epoch, step = ntz_literal("1970-01-01 00:00:00"), F.lit(minutes * 60_000_000)

    def next_mark(c: str) -> F.Column:
        at = F.timestamp_diff("MICROSECOND", epoch, F.col(c))
        return ((at + F.pmod(-at, step)) / step).cast("bigint")  # a whole number

    first, end = next_mark("pickup_datetime"), next_mark("dropoff_datetime")
    changes = (
        trips.select("taxi_type_id", first.alias("first"), end.alias("end"))
        .where("first < end")
        .select("taxi_type_id", F.explode(F.create_map("first", F.lit(1), "end", F.lit(-1))).alias("mark", "change"))
        .groupBy("taxi_type_id", "mark")
        .agg(F.sum("change").alias("change"))
    )
    w = Window.partitionBy("taxi_type_id").orderBy("mark")
    spans = changes.select("taxi_type_id", "mark", F.sum("change").over(w).alias("trips"), F.lead("mark").over(w).alias("until")).where("trips > 0")
    marks = spans.select("taxi_type_id", F.explode(F.sequence("mark", F.col("until") - 1)).alias("mark"), "trips")
    return marks.select(F.timestamp_add("MINUTE", F.col("mark") * minutes, epoch).alias("marked_at"), "taxi_type_id", "trips")


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips are under way at each quarter of an hour, per taxi type."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return under_way_report(src.trip_rows())


# -- distributions --------------------------------------------------------------------


def duration_quantiles_report(trips: DataFrame, quantiles=(0.5, 0.9, 0.99), relative_error: float = 0.01) -> DataFrame:
    """Quantiles of trip duration with a guaranteed relative error on the value.

    Durations are counted in logarithmic buckets (ratio ``gamma`` between bucket edges), an
    exact aggregate with map-side combining. A running count over the small per-bucket
    table finds the bucket holding each quantile's rank; its midpoint is within
    ``relative_error`` of every value in the bucket, the exact quantile included.
    """
    gamma = (1 + relative_error) / (1 - relative_error)
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    buckets = trips.select("taxi_type_id", F.ceil(F.log(gamma, minutes)).alias("bucket")).groupBy(
        "taxi_type_id", "bucket"
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("taxi_type_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select(
        "taxi_type_id",
        "bucket",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(Window.partitionBy("taxi_type_id")).alias("trips"),
    )
    aggs = [F.max("trips").alias("trips")]
    names = []
    for q in quantiles:
        frac = Fraction(q).limit_denominator(10**6)
        name = f"p{round(q * 100):g}"
        names.append(name)
        # The smallest bucket whose running count reaches a share q of the trips.
        reached = F.col("cum") * frac.denominator >= F.col("trips") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col("bucket"))).alias(f"{name}_bucket"))
    per_type = cum.groupBy("taxi_type_id").agg(*aggs)
    return per_type.select(
        "taxi_type_id",
        F.col("trips").cast("bigint"),
        *[
            (2 * F.pow(F.lit(gamma), F.col(f"{n}_bucket")) / (gamma + 1)).alias(n)
            for n in names
        ],
    )


def approx_trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of trip minutes per taxi type, within 1% of the value."""
    src = TripSources.from_folder(spark, folder, lookup=False)
    return duration_quantiles_report(src.trip_rows())

