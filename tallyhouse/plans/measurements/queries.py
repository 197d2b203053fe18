"""Run the measurement load on a folder of Parquet tables, writing the output to a new folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.measurements import convert
from tallyhouse.sources.datasets import read_landed_files
from tallyhouse.sources.files import parse_mixed_files
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import new_shared_path


def measurements_convert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed measurement files in metric units, and return the table."""
    files = read_landed_files(spark, data_dir, "people")
    source_files = files.filter(col("file_path") != f"people/{convert.OUTPUT_NAME}")
    output_dir = new_shared_path(spark, "measurements")
    table = ParquetTable(spark, f"{output_dir}/measurements", convert.METRIC_SCHEMA)
    measurements = parse_mixed_files(source_files, convert.FIELDS, convert.ROW_TAG)
    convert.store_measurements(measurements, output_dir, table)
    return table.read()
