import tempfile

from cabstar.sources import files
from cabstar.sources.staging import stage_yellow, stage_zone_lookup


def _write_csv(df, path):
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def test_yellow_text_round_trips_through_csv(spark, sf001):
    text = spark.read.parquet(f"{sf001}/yellow_tripdata_text.parquet")
    path = f"{tempfile.mkdtemp(prefix='cabstar-csv-')}/yellow.csv"
    _write_csv(text, path)
    scanned = files.scan_by_format(spark, path)
    assert scanned.columns == text.columns
    assert sorted(map(tuple, stage_yellow(scanned).collect()), key=repr) == sorted(
        map(tuple, stage_yellow(text).collect()), key=repr
    )


def test_zone_names_with_commas_quotes_and_spaces_survive_csv(spark, sf001):
    lookup = spark.read.parquet(f"{sf001}/taxi_zone_lookup.parquet")
    path = f"{tempfile.mkdtemp(prefix='cabstar-csv-')}/zones.csv"
    _write_csv(lookup, path)
    scanned = files.scan_csv(spark, path)
    # Text columns come back exactly; the id is text until staging casts it.
    staged = sorted(map(tuple, stage_zone_lookup(scanned).collect()))
    assert staged == sorted(map(tuple, stage_zone_lookup(lookup).collect()))
