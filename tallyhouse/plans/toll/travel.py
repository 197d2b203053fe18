"""Travel times between consecutive toll plazas, used to identify congested road segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lead, lit, pmod, sequence, when

from tallyhouse.functions.dates import to_epoch_seconds

# A vehicle that takes longer than this between two plazas is assumed to have stopped on the way.
MAX_LEG_SECONDS = 1800

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

SEGMENT_HOUR_KEY = ("from_plaza_id", "to_plaza_id", "start_hour")


def legs(passages: DataFrame, max_seconds: int = MAX_LEG_SECONDS) -> DataFrame:
    """Return the ``SEGMENT_HOUR_KEY`` columns and duration in ``seconds`` of each leg.

    A leg is two consecutive passages of a vehicle at different plazas. Passages in the same second
    are ordered by plaza and form no leg with each other; duplicates count once.

    To limit skew, the window is partitioned by vehicle and day, with a look-ahead into the next
    day. A partition has at most one row per second, even if a whole fleet shares a vehicle ID.
    """
    if not 0 < max_seconds <= DAY_SECONDS:
        raise ValueError("the longest leg must be from one second to one day")
    epoch_second = col("second")
    plazas_by_second = passages.groupBy(
        "vehicle_id", to_epoch_seconds(col("passed_at")).alias("second")
    ).agg(
        F.min("plaza_id").alias("first_plaza_id"),
        F.max("plaza_id").alias("from_plaza_id"),
    )
    event_day = floor(epoch_second / DAY_SECONDS)
    window_days = explode(
        sequence(floor((epoch_second - max_seconds) / DAY_SECONDS), event_day)
    )
    vehicle_window = Window.partitionBy("vehicle_id", "day").orderBy(epoch_second)
    leg_columns = {
        "to_plaza_id": lead("first_plaza_id").over(vehicle_window),
        "seconds": lead(epoch_second).over(vehicle_window) - epoch_second,
        "start_hour": (pmod(epoch_second, lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int"),
    }
    candidates = (
        plazas_by_second.withColumn("day", window_days)
        .withColumns(leg_columns)
        .filter(col("day") == event_day)
    )
    is_valid_leg = (col("from_plaza_id") != col("to_plaza_id")) & (
        col("seconds") <= max_seconds
    )
    return candidates.filter(is_valid_leg).select(
        *SEGMENT_HOUR_KEY, col("seconds").cast("int")
    )


def compute_travel_times(
    passages: DataFrame, max_seconds: int = MAX_LEG_SECONDS
) -> DataFrame:
    """Compute the leg count and exact mean, median and p90 travel time per segment and hour.

    Percentiles come from a duration histogram, so they need at most ``max_seconds`` rows per group.
    """
    count = col("count")
    segment_window = Window.partitionBy(*SEGMENT_HOUR_KEY)
    histogram = (
        legs(passages, max_seconds).groupBy(*SEGMENT_HOUR_KEY, "seconds").count()
    )
    cumulative_count = F.sum(count).over(segment_window.orderBy("seconds"))
    distribution = histogram.withColumns(
        {"no_slower": cumulative_count, "all": F.sum(count).over(segment_window)}
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("no_slower") >= percent * col("all"), col("seconds"))
        )

    return distribution.groupBy(*SEGMENT_HOUR_KEY).agg(
        F.sum(count).alias("legs"),
        (F.sum(count * col("seconds")) / F.sum(count)).alias("avg_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )
