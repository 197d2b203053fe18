"""The sales star schema and the two join strategies that reports use on it.

Foreign keys are not enforced, so a fact row may have a null or unmatched customer or product key.
Reports keep these rows in a single group with null dimension columns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit, try_divide

from tallyhouse.functions.dates import months_crossed
from tallyhouse.operators.bitmaps import aggregate_with_distinct_counts
from tallyhouse.operators.lookups import (
    SaltFactor,
    Lookup,
    enrich,
    hot_key_copies,
    is_hot_key,
)
from tallyhouse.operators.sizing import estimate_num_partitions
from tallyhouse.sources.buckets import BucketedRows
from tallyhouse.sources.datasets import read_table

TABLES = ("fact_sales", "dim_customers", "dim_products")

# Default as-of date for age and recency calculations.
REPORT_DATE = date(2025, 1, 1)


@dataclass(frozen=True)
class Star:
    """The order line fact table and its two dimensions, each with one row per key.

    ``bucketed`` holds the same fact rows when the table is bucketed by a key.
    """

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    bucketed: BucketedRows | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Load the star schema from a directory of Parquet tables."""
        return cls(*(read_table(spark, data_dir, name) for name in TABLES))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Star":
        """Load the star schema from a catalog namespace."""
        bucketed = BucketedRows.of(spark, f"{namespace}.fact_sales")
        sales, *dimensions = (spark.table(f"{namespace}.{name}") for name in TABLES)
        return cls(bucketed.by_split if bucketed else sales, *dimensions, bucketed)

    @property
    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The three tables, in the order of ``TABLES``."""
        return self.sales, self.customers, self.products

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Star":
        """Return a copy with a filter or projection applied to the fact table."""
        if not self._is_bucketed:
            return Star(transform(self.sales), self.customers, self.products)
        bucketed = self.bucketed.narrowed(transform)
        return replace(self, sales=bucketed.by_split, bucketed=bucketed)

    def dated(self) -> "Star":
        """Return a copy that excludes fact rows with a null ``order_date``."""
        return self.narrowed(lambda sales: sales.filter(col("order_date").isNotNull()))

    def sales_with(self, columns: Sequence[str], *lookups: Lookup) -> DataFrame:
        """Select fact columns and join the lookups. Only the first join can use bucketing."""
        star = self.narrowed(lambda sales: sales.select(*columns))
        if star.bucketed is None:
            return enrich(star.sales, *lookups)
        return enrich(star.bucketed.enrich(lookups[0]), *lookups[1:])

    def order_counts(self, key: str) -> DataFrame:
        """Count distinct orders per customer or product ``key`` and join its attributes."""
        grouped = self._member_lines(key, ["order_number"]).groupBy(key)
        orders = grouped.agg(count_distinct("order_number").alias("total_orders"))
        return orders.join(self._dimension(key), key, "left")

    def order_history(
        self, key: str, counterpart_key: str, distinct_counts: bool = True
    ) -> DataFrame:
        """Return order dates, totals, average price and attributes per customer or product ``key``.

        The distinct counts ``total_orders`` and ``counterparts`` (keys of the other dimension)
        dominate the cost. Both are null when ``distinct_counts`` is false.
        """
        unit_price = try_divide("sales_amount", "quantity")
        aggregations = {
            "first_date": (F.min, col("order_date")),
            "last_date": (F.max, col("order_date")),
            "total_sales": (F.sum, col("sales_amount")),
            "total_quantity": (F.sum, col("quantity")),
            "prices": (F.sum, unit_price),
            "priced_lines": (F.sum, unit_price.isNotNull().cast("int")),
        }
        input_cols = ["order_date", "sales_amount", "quantity"]
        count_cols = ["total_orders", "counterparts"]
        if distinct_counts:
            distinct_cols = ["order_number", counterpart_key]
            num_partitions, salt_factor, is_hot = self._spread(key, distinct_cols)
            order_lines = self._member_lines(
                key,
                [*input_cols, *distinct_cols],
                num_partitions,
                salt_factor if num_partitions else None,
            )
            aggregated = aggregate_with_distinct_counts(
                order_lines,
                key,
                aggregations,
                *distinct_cols,
                num_partitions,
                salt_factor,
                is_hot,
            )
        else:
            grouped = self._member_lines(key, input_cols).groupBy(key)
            totals = grouped.agg(
                *(agg_func(column) for agg_func, column in aggregations.values())
            )
            aggregated = totals.withColumns(
                dict.fromkeys(count_cols, lit(None).cast("bigint"))
            )
        derived_cols = {
            "lifespan": months_crossed(col("first_date"), col("last_date")),
            "mean_price": try_divide("prices", "priced_lines"),
        }
        history = aggregated.toDF(key, *aggregations, *count_cols).withColumns(
            derived_cols
        )
        return history.join(self._dimension(key), key, "left")

    def product_totals(
        self,
        measure: str,
        output_col: str,
        attributes: Sequence[str],
        **periods: Column,
    ) -> DataFrame:
        """Sum a fact column by ``periods`` and product ``attributes``.

        The fact table is pre-aggregated per product so that best sellers do not skew the join.
        """
        period_cols = [period.alias(name) for name, period in periods.items()]
        per_product = self.sales.groupBy(*period_cols, "product_key").agg(
            F.sum(measure).alias(output_col)
        )
        enriched = per_product.join(self.products, "product_key", "left")
        return enriched.groupBy(*periods, *attributes).agg(
            F.sum(output_col).alias(output_col)
        )

    @property
    def _is_bucketed(self) -> bool:
        # ``bucketed`` is stale in a copy whose ``sales`` DataFrame has been replaced.
        return self.bucketed is not None and self.bucketed.by_split is self.sales

    def _dimension(self, key: str) -> DataFrame:
        return {"customer_key": self.customers, "product_key": self.products}[key]

    def _spread(
        self, key: str, distinct_cols: Sequence[str]
    ) -> tuple[int | None, SaltFactor, Column | None]:
        """Return the partition count, salt factor and hot-key predicate for distinct counts."""
        if not (num_partitions := estimate_num_partitions(self.sales)):
            return None, 1, None
        # Each row is shuffled once per distinct-count column.
        num_partitions *= len(distinct_cols)
        key_pairs = ([key, name] for name in distinct_cols)
        salt_factor, *pair_salt_factors = hot_key_copies(
            self.sales, [key], *key_pairs, tasks=num_partitions
        )
        is_hot = is_hot_key(*pair_salt_factors)
        # A hot key may be missing from the dimension, in which case it is null by aggregation time.
        return (
            num_partitions,
            salt_factor,
            None if is_hot is None else is_hot | isnull(key),
        )

    def _member_lines(
        self,
        key: str,
        columns: Sequence[str],
        num_partitions: int | None = None,
        salt_factor: SaltFactor | None = None,
    ) -> DataFrame:
        """Set unmatched fact keys to null up front, since distinct counts can't be summed later."""
        dimension_keys = self._dimension(key).select(key, col(key).alias("member"))
        key_lookup = Lookup(dimension_keys, [key], copies=salt_factor).if_shuffled(
            num_partitions
        )
        return self.sales_with([key, *columns], key_lookup).select(
            col("member").alias(key), *columns
        )


def lifespan_months() -> Column:
    """Return an aggregate that counts month boundaries between the first and last order."""
    return months_crossed(F.min("order_date"), F.max("order_date"))
