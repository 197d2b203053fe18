"""Parse batch or streaming toll messages such as ``Tue Mar  5 07:08:09 2024,100042,car,4003``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    count,
    get,
    inline,
    lit,
    split,
)

from tallyhouse.functions.dates import parse_ctime
from tallyhouse.functions.numbers import parse_identifier
from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators.parsing import with_parsed

PASSAGE_COLUMNS = ("passed_at", "vehicle_id", "vehicle_type", "plaza_id")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed passage columns and a rejection ``reason``, which is null for valid messages."""
    fields = split("message_text", ",", len(PASSAGE_COLUMNS) + 1)
    parsed = with_parsed(
        messages,
        passed_at=parse_ctime(get(fields, 0)),
        vehicle_id=parse_identifier(get(fields, 1)),
        vehicle_type=get(fields, 2),
        plaza_id=parse_identifier(get(fields, 3)),
        field_count=array_size(fields),
    )
    reject_conditions = {
        "field_count": ~col("field_count").eqNullSafe(len(PASSAGE_COLUMNS)),
        "bad_time": col("passed_at").isNull(),
        "bad_id": col("vehicle_id").isNull() | col("plaza_id").isNull(),
    }
    return parsed.withColumn("reason", first_matching_label(reject_conditions)).drop(
        "field_count"
    )


def get_valid_passages(messages: DataFrame) -> DataFrame:
    """Return the passage from each valid message, with its message ID and arrival time."""
    valid_messages = parse_messages(messages).filter(col("reason").isNull())
    return valid_messages.select("message_id", "received_at", *PASSAGE_COLUMNS)


def find_frequent_vehicles(passages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all vehicles with at least ``min_share`` of passages, and none below half that share.

    Builds a fixed-size frequent-items sketch in one pass. It tracks enough vehicles to keep the
    error below ``0.25 * min_share``, so a threshold of ``0.75 * min_share`` separates the groups.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    sketch = call_function("approx_top_k", "vehicle_id", lit(top_k), lit(max_tracked))
    summary = passages.agg(count("*").alias("total"), sketch.alias("heaviest"))
    top_vehicles = summary.select(
        "total", inline("heaviest").alias("vehicle_id", "approx_passages")
    )
    return top_vehicles.filter(
        col("approx_passages") >= col("total") * min_share * 0.75
    ).drop("total")
