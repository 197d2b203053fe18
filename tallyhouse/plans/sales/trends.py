"""Sales trend reports. Order lines with a null order date are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    date_format,
    dense_rank,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    quarter,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions.numbers import truncated_mean, truncated_quotient
from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators.bitmaps import build_bitmaps, cardinality, merged
from tallyhouse.operators.lookups import enrich, summary_lookup
from tallyhouse.operators.ordering import with_dense_rank
from tallyhouse.operators.selection import top_k_per_group
from tallyhouse.plans.sales.star import Star

# 2**14 registers per sketch give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def monthly_trend(star: Star) -> DataFrame:
    """Return monthly sales, distinct customers and quantity, with the month in three formats."""
    by_month = star.dated().sales.groupBy(
        trunc("order_date", "month").alias("month_start")
    )
    totals = by_month.agg(
        F.sum("sales_amount").alias("total_sales"),
        count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    )
    return totals.select(
        "month_start",
        year("month_start").alias("order_year"),
        F.month("month_start").alias("order_month"),
        date_format("month_start", "yyyy-MMM").alias("month_label"),
        *totals.columns[1:],
    )


def compute_cumulative_sales(star: Star, grain: str = "year") -> DataFrame:
    """Sum sales per ``year``, ``quarter`` or ``month``, with a running total and average price."""
    start_col = f"{grain}_start"
    by_period = star.dated().sales.groupBy(trunc("order_date", grain).alias(start_col))
    totals = by_period.agg(
        F.sum("sales_amount").alias("total_sales"),
        truncated_mean("price").alias("avg_price"),
    )
    # An unpartitioned window is safe: there is one row per period, regardless of fact table size.
    running_window = Window.orderBy(start_col)
    running_avg = truncated_quotient(
        F.sum("avg_price").over(running_window), count("avg_price").over(running_window)
    )
    return totals.withColumns(
        {
            "running_total_sales": F.sum("total_sales").over(running_window),
            "moving_average_price": running_avg,
        }
    )


def compute_year_over_year(star: Star) -> DataFrame:
    """Compare each product name's yearly sales to its average and its previous year with sales."""
    yearly = star.dated().product_totals(
        "sales_amount", "current_sales", ["product_name"], order_year=year("order_date")
    )
    sales = col("current_sales")
    product_window = Window.partitionBy("product_name")
    avg_sales = truncated_quotient(
        F.sum(sales).over(product_window), count(sales).over(product_window)
    )
    prev_sales = lag(sales).over(product_window.orderBy("order_year"))
    with_baselines = yearly.withColumns(
        {"avg_sales": avg_sales, "py_sales": prev_sales}
    )
    diff_avg = sales - col("avg_sales")
    diff_prev = sales - col("py_sales")
    avg_label = first_matching_label(
        {"Above Avg": diff_avg > 0, "Below Avg": diff_avg < 0}, "Avg"
    )
    yoy_label = first_matching_label(
        {"Increase": diff_prev > 0, "Decrease": diff_prev < 0}, "No Change"
    )
    return with_baselines.select(
        *yearly.columns,
        "avg_sales",
        diff_avg.alias("diff_avg"),
        avg_label.alias("avg_change"),
        "py_sales",
        diff_prev.alias("diff_py"),
        yoy_label.alias("py_change"),
    )


def quarter_top_products(star: Star, k: int = 3) -> DataFrame:
    """Return the product-month pairs with the top ``k`` quantities per quarter, across all years.

    Ranking is at product-month grain, so a product name can appear more than once in a quarter.
    """
    monthly = star.dated().product_totals(
        "quantity",
        "month_quantity",
        ["product_name"],
        order_quarter=quarter("order_date"),
        order_month=F.month("order_date"),
    )
    product_window = Window.partitionBy("order_quarter", "product_name")
    with_totals = monthly.withColumn(
        "product_quarter_quantity", F.sum("month_quantity").over(product_window)
    )
    top_products = top_k_per_group(
        with_totals, ["order_quarter"], "month_quantity", k, "product_rank"
    )
    quarter_totals = (
        monthly.groupBy("order_quarter")
        .agg(F.sum("month_quantity").alias("quarter_quantity"))
        .withColumn(
            "quarter_rank", dense_rank().over(Window.orderBy(desc("quarter_quantity")))
        )
    )
    ranked = top_products.join(broadcast(quarter_totals), "order_quarter", "left")
    return ranked.select(
        *with_totals.columns, "quarter_quantity", "product_rank", "quarter_rank"
    )


def product_sales_by_year(star: Star) -> DataFrame:
    """Sum yearly sales per product key, with the all-time total and dense rank by product name."""
    yearly = (
        star.dated()
        .sales.groupBy(year("order_date").alias("order_year"), "product_key")
        .agg(F.sum("sales_amount").alias("yearly_sales"))
        .join(star.products, "product_key", "left")
        .select("order_year", "product_key", "product_name", "yearly_sales")
    )
    totals = yearly.groupBy("product_name").agg(
        F.sum("yearly_sales").alias("total_sales")
    )
    ranked = with_dense_rank(totals, "total_sales", "sales_rank")
    return enrich(yearly, summary_lookup(ranked, ["product_name"]))


def category_sales_by_year(star: Star) -> DataFrame:
    """Sum yearly sales per non-null category, with its all-time total and dense rank."""
    yearly = star.dated().product_totals(
        "sales_amount", "yearly_sales", ["category"], order_year=year("order_date")
    )
    # Unlike products, categories have low enough cardinality for plain window functions.
    total = F.sum("yearly_sales").over(Window.partitionBy("category"))
    rank = dense_rank().over(Window.orderBy(desc("total_sales"))).cast("bigint")
    categorized = yearly.filter(col("category").isNotNull())
    return categorized.withColumn("total_sales", total).withColumn("sales_rank", rank)


def estimate_customers_by_period(star: Star) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall in a single scan.

    HyperLogLog sketches are built at month grain only, then merged into the coarser grains.
    """
    # Hash order numbers first: the sketch ignores empty strings, which are valid order numbers.
    order_hash = when(col("order_number").isNotNull(), xxhash64("order_number"))
    monthly_sketches = (
        star.dated()
        .sales.groupBy(trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("customers"),
            hll_sketch_agg(order_hash, HLL_LG_CONFIG_K).alias("orders"),
        )
        .withColumns({"year": trunc("month", "year"), "all": lit(None).cast("date")})
    )
    period_sketches = monthly_sketches.unpivot(
        ["lines", "customers", "orders"],
        ["month", "year", "all"],
        "grain",
        "period_start",
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.sum("lines").alias("order_lines"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    )


def compute_customer_flow(star: Star) -> DataFrame:
    """Count distinct customer keys for each month, quarter and year with sales in a single scan.

    Customers are ``new`` if they have no earlier purchase, ``retained`` if they purchased in the
    immediately preceding period, and ``returning`` otherwise. Monthly bitmaps are merged into the
    coarser grains and compared word by word, so each window has at most one row per period.
    """
    month = trunc("order_date", "month").alias("month")
    grains = MONTHS_PER_GRAIN.items()
    periods = array(
        *(struct(lit(grain), lit(n), trunc("month", grain)) for grain, n in grains)
    )
    period_cols = ["grain", "months", "period_start"]
    monthly_bitmaps = build_bitmaps(star.dated().sales, [month], "customer_key")
    period_bitmaps = merged(
        monthly_bitmaps.select(inline(periods).alias(*period_cols), "word", "bits"),
        period_cols,
    )

    window = Window.partitionBy("grain", "word").orderBy("period_start")
    is_consecutive = add_months(lag("period_start").over(window), "months") == col(
        "period_start"
    )
    history_cols = {
        "ever": bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "lately": when(is_consecutive, lag("bits").over(window)),
    }
    with_history = period_bitmaps.withColumns(history_cols).fillna(
        0, list(history_cols)
    )
    return with_history.groupBy("grain", "period_start").agg(
        cardinality().alias("customers"),
        cardinality(expr("bits & ~ever")).alias("new_customers"),
        cardinality(expr("bits & lately")).alias("retained_customers"),
        cardinality(expr("bits & ever & ~lately")).alias("returning_customers"),
    )
