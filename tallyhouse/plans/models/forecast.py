"""Linear trend forecast of monthly sales by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, sequence, trunc

from tallyhouse.functions.dates import months_crossed
from tallyhouse.functions.numbers import zero_if_tiny
from tallyhouse.functions.text import is_known
from tallyhouse.operators.aggregates import sum_or_zero, with_global_aggregates
from tallyhouse.plans.sales.star import Star


def category_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Extrapolate each known category's least-squares trend ``horizon`` months past the last order.

    The fit covers all months from the warehouse's first order to its last. Months without sales
    count as zero and contribute nothing to the two regression sums, so no gap filling is needed.
    """
    month = trunc("order_date", "month")
    date_range = star.sales.agg(
        F.max(month).alias("last_month"),
        (months_crossed(F.min(month), F.max(month)) + 1).alias("months"),
    )
    monthly_sales = star.dated().product_totals(
        "sales_amount", "sales", ["category"], month=month
    )
    num_months = col("months")
    sales = col("sales").cast("decimal(19,0)")
    # Offset from the midpoint of the date range, doubled so that the sums stay exact integers.
    month_offset = num_months - 1 - 2 * months_crossed(col("month"), col("last_month"))
    sums = (
        with_global_aggregates(
            monthly_sales.filter(is_known(col("category"))), date_range
        )
        .filter(num_months > 1)
        .groupBy("category", "last_month", "months")
        .agg(
            sum_or_zero(sales).alias("total"),
            sum_or_zero(sales * month_offset).alias("moment"),
        )
    )
    months_ahead = col("ahead")
    slope = 6 * col("moment").cast("double") / (F.pow(num_months, 3) - num_months)
    forecast = col("total").cast("double") / num_months + slope * (
        (num_months - 1) / 2 + months_ahead
    )
    return sums.withColumn("ahead", explode(sequence(lit(1), lit(horizon)))).select(
        "category",
        add_months("last_month", months_ahead).alias("forecast_month"),
        zero_if_tiny(forecast).alias("forecast_sales"),
        zero_if_tiny(slope).alias("monthly_trend"),
    )
