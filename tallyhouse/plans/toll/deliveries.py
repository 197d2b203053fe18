"""Consolidate daily toll deliveries: three files in three formats, joined by line number.

Line n of each file describes the same passage. Input rows have the columns ``batch_id``,
``batch_date``, ``file_kind``, ``line_no`` and ``raw_line``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    substring_index,
    trim,
    upper,
    when,
)

from tallyhouse.functions.fields import characters, extract_fields_by_position
from tallyhouse.functions.text import empty_to_null, first_matching_label
from tallyhouse.sources.files import write_csv

POSITION_KEY = ["batch_id", "line_no"]

# The three file kinds and the positions of the fields extracted from each.
FILE_KINDS = ("vehicle", "plaza", "payment")
VEHICLE_FIELDS = {"row_id": 1, "passed_at": 2, "vehicle_number": 3, "vehicle_type": 4}
PLAZA_FIELDS = {"axles": 5, "plaza_id": 6, "plaza_code": 7}
PAYMENT_ROW_ID_SPAN = (1, 10)
PAYMENT_CODES_SPAN = (59, 67)
PAYMENT_FIELDS = {"payment_code": 1, "vehicle_code": 2}


def pivot_by_file_kind(lines: DataFrame) -> DataFrame:
    """Pivot to one row per line position with ``vehicle``, ``plaza`` and ``payment`` columns.

    Missing lines are null. A single aggregation replaces two full outer joins and distributes
    even a large delivery across partitions.
    """
    file_kind = col("file_kind")
    pivot_columns = (
        F.max(when(file_kind == kind, col("raw_line"))).alias(kind)
        for kind in FILE_KINDS
    )
    recognized_lines = lines.filter(file_kind.isin(*FILE_KINDS))
    return recognized_lines.groupBy(*POSITION_KEY).agg(
        F.min("batch_date").alias("batch_date"), *pivot_columns
    )


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Extract the nine string fields for each line position and uppercase the vehicle type."""
    fields = {
        **extract_fields_by_position(col("vehicle"), ",", VEHICLE_FIELDS),
        **extract_fields_by_position(col("plaza"), "\t", PLAZA_FIELDS),
        **extract_fields_by_position(
            characters(col("payment"), *PAYMENT_CODES_SPAN), " ", PAYMENT_FIELDS
        ),
    }
    fields["vehicle_type"] = upper(fields["vehicle_type"])
    return pivot_by_file_kind(lines).withColumns(fields).drop(*FILE_KINDS)


def write_consolidated(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite each delivery's CSV partition and return the full output dataset."""
    # Range partitioning, unlike hash partitioning, keeps each delivery in a few files in line order.
    consolidated = consolidate_lines(lines.repartitionByRange(*POSITION_KEY)).drop(
        "batch_date"
    )
    sorted_rows = consolidated.sortWithinPartitions(*POSITION_KEY)
    return write_csv(
        sorted_rows, f"{output}/consolidated_csv", partition_by=["batch_id"]
    )


def find_row_id_mismatches(lines: DataFrame) -> DataFrame:
    """Return line positions where row IDs are ``missing`` or ``different`` across the three files."""
    raw_ids = {
        "vehicle_row_id": substring_index("vehicle", ",", 1),
        "plaza_row_id": substring_index("plaza", "\t", 1),
        "payment_row_id": characters(col("payment"), *PAYMENT_ROW_ID_SPAN),
    }
    row_ids = (
        empty_to_null(trim(raw_id)).alias(name) for name, raw_id in raw_ids.items()
    )
    vehicle, plaza, payment = map(col, raw_ids)
    mismatch_conditions = {
        "missing": vehicle.isNull() | plaza.isNull() | payment.isNull(),
        "different": (vehicle != plaza) | (plaza != payment),
    }
    ids_by_position = pivot_by_file_kind(lines).select(*POSITION_KEY, *row_ids)
    return ids_by_position.withColumn(
        "problem", first_matching_label(mismatch_conditions)
    ).dropna(subset=["problem"])


def summarize_plaza_payments(lines: DataFrame) -> DataFrame:
    """Count passages and distinct vehicles per day, plaza, vehicle type and payment code."""
    grouped = consolidate_lines(lines).groupBy(
        "batch_date", "plaza_id", "vehicle_type", "payment_code"
    )
    return grouped.agg(
        count("*").alias("passages"), count_distinct("vehicle_number").alias("vehicles")
    )
