"""Merge CSV, JSON-lines and XML measurement files and load them in metric units."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import parse_finite, round_half_even
from tallyhouse.functions.text import empty_to_null, strip
from tallyhouse.operators.routing import multicast
from tallyhouse.sources.files import read_mixed_folder, write_csv
from tallyhouse.sources.locations import open_table
from tallyhouse.sources.tables import Table

FIELDS = ("name", "height", "weight")
ROW_TAG = "person"
METRIC_SCHEMA = "name STRING, height_m DOUBLE, weight_kg DOUBLE"

# The CSV output name. Previous output may be in the source folder and must not be converted again.
OUTPUT_NAME = "transformed_data.csv"

METRES_PER_INCH = 0.0254
KILOGRAMS_PER_POUND = 0.45359237


@dataclass(frozen=True)
class LoadReport:
    """The table's row count after a load."""

    rows: int


def to_metric(measurements: DataFrame) -> DataFrame:
    """Convert string values in inches and pounds to metres and kilograms, rounded to two decimals.

    Missing or unparseable measurements become null; their rows are kept.
    """

    def convert_units(column_name: str, factor: float) -> Column:
        return round_half_even(parse_finite(strip(col(column_name))) * factor, 2)

    return measurements.select(
        empty_to_null(col("name")).alias("name"),
        convert_units("height", METRES_PER_INCH).alias("height_m"),
        convert_units("weight", KILOGRAMS_PER_POUND).alias("weight_kg"),
    )


def store_measurements(
    measurements: DataFrame, output: str, table: Table
) -> LoadReport:
    """Convert the records once, overwrite the CSV in ``output`` and replace the table's rows."""
    row_count, _ = multicast(
        to_metric(measurements),
        table.replace,
        lambda df: write_csv(df, f"{output}/{OUTPUT_NAME}"),
    )
    return LoadReport(row_count)


def load_measurements(
    spark: SparkSession, source: str, output: str, table: str
) -> LoadReport:
    """Convert a folder's measurement files to metric units and write them to CSV and a table.

    Args:
        source: a folder with ``.csv``, ``.json`` and ``.xml`` files; others are skipped.
        output: the folder in which ``transformed_data.csv`` is overwritten.
        table: a Parquet folder, or ``<jdbc url>#<table>``.
    """
    measurements = read_mixed_folder(
        spark, source, FIELDS, ROW_TAG, exclude=[OUTPUT_NAME]
    )
    return store_measurements(
        measurements, output, open_table(spark, table, METRIC_SCHEMA)
    )
