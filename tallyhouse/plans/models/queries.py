"""Train the models on a folder with ``fact_sales``, ``dim_customers`` and ``dim_products``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import clusters, forecast
from tallyhouse.plans.sales.star import REPORT_DATE, Star


def category_sales_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Return each category's monthly trend and sales forecast (three months by default)."""
    return forecast.category_forecast(Star.read(spark, data_dir), horizon)


def customer_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers by recency, order count and spend (four segments by default)."""
    return clusters.customer_clusters(Star.read(spark, data_dir), k, as_of)
