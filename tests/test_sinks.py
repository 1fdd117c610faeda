import pytest
from pyspark.sql import functions as F

from cabstar.sources.sinks import append_table


def test_append_creates_then_appends_without_dedup(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id int, name string")
    assert append_table(df, "sink_test.rows") == 2
    assert append_table(df.select("name", "id"), "sink_test.rows") == 2  # matched by name
    assert spark.table("sink_test.rows").count() == 4
    assert spark.table("sink_test.rows").where(F.col("name") == "a").count() == 4


def test_append_rejects_unknown_column(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    append_table(spark.createDataFrame([(1,)], "id int"), "sink_test.narrow")
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(1, 2)], "id int, other int"), "sink_test.narrow")
