"""Primary and foreign key checks for the warehouse, whose storage does not enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tallyhouse.operators.integrity import find_key_violations, find_orphan_keys
from tallyhouse.operators.routing import union_with_label, union_by_name
from tallyhouse.plans.sales.star import Star


def key_violations(star: Star, transactions: DataFrame) -> DataFrame:
    """Return null or duplicate order-line keys and orphan foreign keys, with a row count for each.

    An order line is keyed by order number and product. The result is empty if all keys are valid.
    """
    line_key_violations = find_key_violations(
        star.sales, ["order_number", "product_key"]
    ).select(
        concat("fault", lit("_line_key")).alias("violation"),
        "order_number",
        col("product_key").alias("key_value"),
        "row_count",
    )
    orphan_keys = {
        "orphan_product": find_orphan_keys(star.sales, star.products, "product_key"),
        "orphan_customer": find_orphan_keys(star.sales, star.customers, "customer_key"),
        "orphan_transaction_customer": find_orphan_keys(
            transactions, star.customers, "customer_id"
        ),
    }
    return union_by_name(
        [line_key_violations, union_with_label(orphan_keys, "violation")]
    )
