"""The check of primary keys finds every repeat, though it exchanges bitmaps and not keys."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cabstar.operators import constraints as C
from cabstar.schemas import ALL_TABLES, FACT_TRIPS


def _reported(spark, keys, parts=6):
    other = next(t for t in ALL_TABLES if t.key and t is not FACT_TRIPS)
    tables = {
        "trips": (spark.createDataFrame([(k,) for k in keys], f"{FACT_TRIPS.key} bigint").repartition(parts), FACT_TRIPS),
        "other": (spark.createDataFrame([(1,), (2,)], f"{other.key} int"), other),
        "none": (spark.createDataFrame([], f"{FACT_TRIPS.key} bigint"), FACT_TRIPS),
    }
    rows = {r.table_name: (r.duplicate_keys, r.null_keys) for r in C.key_report(spark, tables).collect()}
    assert rows["other"] == rows["none"] == (0, 0)
    return rows["trips"]


def test_every_repeated_key_is_counted(spark):
    rng = random.Random(2)
    edges = [-(2**63), 2**63 - 1, -32769, -32768, -32767, -1, 0, 1, 32767, 32768, 32769, 65536, 10**12]
    assert _reported(spark, edges) == (0, 0)
    keys = [*range(40_000), *edges[:5], *(rng.randrange(10**6) for _ in range(3000)), 10**12, 10**12, 10**12, None, None, -1, -1]
    assert _reported(spark, keys) == (sum(n > 1 for k, n in Counter(keys).items() if k is not None), 2)


def test_neighbouring_keys_are_exchanged_as_one_row(spark):
    keys = spark.range(1, 2_000_001, numPartitions=8).select(F.lit("trips").alias("table_name"), F.col("id").alias("key"))
    blocks = C.key_blocks(keys)
    assert blocks.agg(F.sum("n"), F.sum("marks"), F.count(F.lit(1))).first()[:] == (2_000_000, 2_000_000, 62)
    before_exchange = blocks._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning", 1)[1]
    assert "partial_bitmap_construct_agg" in before_exchange
