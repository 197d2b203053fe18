"""Sessionization: grouping each key's events into sessions separated by an inactivity gap.

Spark's ``session_window`` needs a watermark to evict state, so it drops late events. This module
represents sessions as time intervals that can be merged no matter how late the data arrives.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from tallyhouse.functions.dates import to_epoch_seconds


def session_time_bucket(timestamp: Column, gap: timedelta) -> Column:
    """Return the index of the ``gap``-wide time bucket containing a timezone-naive timestamp.

    A key's events in the same bucket always belong to the same session. Pre-aggregating by bucket
    therefore limits even a hot key to one row per bucket.
    """
    return floor(to_epoch_seconds(timestamp) / gap.total_seconds())


def with_session(
    df: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add a ``session`` number to each key's intervals, splitting on inactivity exceeding ``gap``."""
    window = Window.partitionBy(key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = df.withColumn(
        "session", (col(start_col) > prev_max_end + lit(gap)).cast("int")
    )
    return flagged_df.withColumn(
        "session", coalesce(F.sum("session").over(window), lit(0))
    )
