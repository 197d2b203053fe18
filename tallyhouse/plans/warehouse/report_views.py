"""The main reports as persistent views that any session can query for up-to-date results.

The catalog stores views as SQL, so these reimplement the DataFrame reports. A view can't detect hot
keys in advance, so facts are either pre-aggregated or joined in a way that lets adaptive query
execution (AQE) split skewed partitions. AQE only does so when both sides are shuffled for that join.
Joins to a result already partitioned by the join key therefore use ``<=>``, which requires a
different partitioning.

Joins between growing tables use join strategy hints. Spark would otherwise decide to broadcast based
on compressed file size, which can be just a few megabytes for millions of rows.

Spark reuses a subplan across the views in a statement only if their plans for it are identical. An
inner join on ``=`` would push a null filter into the shared subplan, so these joins also use ``<=>``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.operators.ordering import RANK_BLOCK_BITS
from tallyhouse.plans.sales.customers import (
    AGE_LIMITS,
    ESTABLISHED_MONTHS,
    OLDEST_GROUP,
    VIP_SPEND,
)
from tallyhouse.plans.sales.products import HIGH_REVENUE, MID_REVENUE
from tallyhouse.plans.sales.star import TABLES
from tallyhouse.sources import metastore
from tallyhouse.sources.datasets import SCHEMAS

REPORT_SOURCE_TABLES = (*TABLES, "epidemic_days")


def _month_diff_sql(start: str, end: str) -> str:
    return f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"


def _dense_rank_sql(table: str, value_col: str, group_cols: Sequence[str] = ()) -> str:
    """Build SQL for each group's distinct values (``total``) and descending dense rank (``place``).

    Ranking is partitioned into blocks of values that share the same high bits.
    """
    block_keys = ", ".join([*group_cols, "block"])
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return f"""
        WITH levels AS (
            SELECT DISTINCT {", ".join([*group_cols, value_col])} AS total,
                coalesce(-shiftright({value_col}, {RANK_BLOCK_BITS}), {2**62}) AS block
            FROM {table}),
        blocks AS (
            SELECT {block_keys}, sum(count(*)) OVER ({partition_clause} ORDER BY block) - count(*) AS ahead
            FROM levels GROUP BY {block_keys})
        SELECT *, ahead + row_number() OVER (PARTITION BY {block_keys} ORDER BY total DESC) AS place
        FROM levels JOIN blocks USING ({block_keys})"""


def _join_subtotals_sql(level: str, alias: str) -> str:
    """Build SQL joining ``q`` to the subtotal and rank of its ``level`` within each age group.

    Every row has exactly one match, but Spark can only infer that for a left join using ``=`` on the
    grouping keys. With ``<=>``, a query that selects neither ``total`` nor ``place`` would still
    rejoin the order lines just to get the names.
    """
    return f"""
        LEFT JOIN (
            SELECT age_group, ifnull({level}, '') AS name, isnull({level}) AS unnamed,
                sum(product_quantity) AS total, bigint(dense_rank() OVER (
                    PARTITION BY age_group ORDER BY sum(product_quantity) DESC)) AS place
            FROM quantities GROUP BY age_group, name, unnamed) {alias}
        ON q.age_group = {alias}.age_group
            AND ifnull(q.{level}, '') = {alias}.name AND isnull(q.{level}) = {alias}.unnamed"""


_AGE_GROUP_CASES = " ".join(
    f"WHEN age < {limit} THEN '{label}'" for label, limit in AGE_LIMITS.items()
)

CUSTOMER_REPORT_SQL = f"""
    WITH history AS (
        SELECT /*+ SHUFFLE_HASH(c) */ c.customer_key, max(order_date) AS last_order_date,
            count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
            sum(quantity) AS total_quantity, count(DISTINCT product_key) AS total_products,
            {_month_diff_sql("min(order_date)", "max(order_date)")} AS lifespan
        FROM {{namespace}}.fact_sales f
        LEFT JOIN {{namespace}}.dim_customers c ON f.customer_key = c.customer_key
        WHERE order_date IS NOT NULL GROUP BY c.customer_key)
    SELECT /*+ MERGE(history) */ customer_key, customer_number,
        concat_ws('', first_name, ' ', last_name) AS customer_name,
        year({{today}}) - year(birthdate) AS age,
        CASE {_AGE_GROUP_CASES} ELSE '{OLDEST_GROUP}' END AS age_group,
        CASE WHEN lifespan < {ESTABLISHED_MONTHS} OR total_sales IS NULL THEN 'New'
            WHEN total_sales > {VIP_SPEND} THEN 'VIP' ELSE 'Regular' END AS customer_segment,
        last_order_date, {_month_diff_sql("last_order_date", "{today}")} AS recency,
        total_orders, total_sales, total_quantity, total_products, lifespan,
        if(total_sales = 0, 0, total_sales div nullif(total_orders, 0)) AS avg_order_value,
        total_sales div greatest(lifespan, 1) AS avg_monthly_spend
    FROM history LEFT JOIN {{namespace}}.dim_customers USING (customer_key)"""

PRODUCT_REPORT_SQL = f"""
    WITH history AS (
        SELECT /*+ SHUFFLE_HASH(p) */ p.product_key, max(order_date) AS last_sale_date,
            {_month_diff_sql("min(order_date)", "max(order_date)")} AS lifespan,
            count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
            sum(quantity) AS total_quantity, count(DISTINCT customer_key) AS total_customers,
            round(avg(try_divide(sales_amount, quantity)), 1) AS avg_selling_price
        FROM {{namespace}}.fact_sales f
        LEFT JOIN {{namespace}}.dim_products p ON f.product_key = p.product_key
        WHERE order_date IS NOT NULL GROUP BY p.product_key)
    SELECT /*+ MERGE(history) */ product_key, product_name, category, subcategory, cost,
        last_sale_date, {_month_diff_sql("last_sale_date", "{today}")} AS recency_in_months,
        CASE WHEN total_sales > {HIGH_REVENUE} THEN 'High-Performer'
            WHEN total_sales >= {MID_REVENUE} THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
        lifespan, total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
        if(total_orders = 0, 0, total_sales div total_orders) AS avg_order_revenue,
        total_sales div greatest(lifespan, 1) AS avg_monthly_revenue
    FROM history LEFT JOIN {{namespace}}.dim_products USING (product_key)"""

_YEARLY_SALES_SQL = """
    SELECT year(order_date) AS order_year, product_key, sum(sales_amount) AS yearly_sales
    FROM {namespace}.fact_sales WHERE order_date IS NOT NULL GROUP BY ALL"""

PRODUCTS_BY_YEAR_SQL = f"""
    WITH summed AS ({_YEARLY_SALES_SQL}),
    yearly AS (
        SELECT /*+ MERGE(summed) */ order_year, product_key, product_name, yearly_sales
        FROM summed LEFT JOIN {{namespace}}.dim_products USING (product_key)),
    totals AS (SELECT product_name, sum(yearly_sales) AS total_sales FROM yearly GROUP BY ALL),
    ranked AS (
        SELECT * FROM totals JOIN ({_dense_rank_sql("totals", "total_sales")}) ON total_sales <=> total)
    SELECT /*+ MERGE(yearly) */ yearly.*, total_sales, place AS sales_rank
    FROM yearly JOIN ranked ON yearly.product_name <=> ranked.product_name"""

CATEGORIES_BY_YEAR_SQL = f"""
    WITH summed AS ({_YEARLY_SALES_SQL}),
    yearly AS (
        SELECT /*+ MERGE(summed) */ order_year, category, sum(summed.yearly_sales) AS yearly_sales,
            sum(sum(summed.yearly_sales)) OVER (PARTITION BY category) AS total_sales
        FROM summed JOIN {{namespace}}.dim_products p ON summed.product_key <=> p.product_key
        WHERE p.product_key IS NOT NULL AND category IS NOT NULL GROUP BY order_year, category)
    SELECT *, bigint(dense_rank() OVER (ORDER BY total_sales DESC)) AS sales_rank FROM yearly"""

AGE_GROUP_SPENDING_SQL = """
    WITH summed AS (
        SELECT customer_key AS buyer, sum(sales_amount) AS amount,
            count(sales_amount) AS priced_lines, count(*) AS lines
        FROM {namespace}.fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
    SELECT /*+ MERGE(summed) */ age_group, sum(amount) AS total_sales, sum(lines) AS total_orders,
        sum(amount) div nullif(sum(priced_lines), 0) AS average_order_value
    FROM summed JOIN {namespace}.report_customers ON buyer <=> customer_key GROUP BY age_group"""

# The report's unknown-customer row matches no order line, so add an all-null row to keep its age group.
AGE_GROUP_PRODUCTS_SQL = f"""
    WITH lines AS (
        SELECT customer_key AS buyer, product_key, quantity
        FROM {{namespace}}.fact_sales WHERE customer_key IS NOT NULL
        UNION ALL SELECT NULL, NULL, NULL),
    summed AS (
        SELECT /*+ SHUFFLE_HASH(buyers) */ age_group, product_key, sum(quantity) AS quantity
        FROM lines JOIN {{namespace}}.report_customers buyers ON buyer <=> customer_key
        GROUP BY ALL),
    quantities AS (
        SELECT /*+ MERGE(summed) */ age_group, category, subcategory, product_name,
            sum(quantity) AS product_quantity
        FROM summed LEFT JOIN {{namespace}}.report_products USING (product_key) GROUP BY ALL)
    SELECT q.*, c.total AS category_quantity, s.total AS subcategory_quantity,
        p.place AS product_rank, c.place AS category_rank, s.place AS subcategory_rank
    FROM quantities q
    JOIN ({_dense_rank_sql("quantities", "product_quantity", ["age_group"])}) p
        ON q.age_group = p.age_group AND q.product_quantity <=> p.total
    {_join_subtotals_sql("category", "c")}
    {_join_subtotals_sql("subcategory", "s")}"""

ROLLING_VACCINATIONS_SQL = r"""
    WITH entries AS (
        SELECT sheet, continent, location_name, report_date, population, try_cast(regexp_extract(
            new_vaccinations, r'\A *+([+-]?[0-9]++) *+\z') AS BIGINT) AS new_vaccinations
        FROM {namespace}.epidemic_days
        WHERE location_name IS NOT NULL AND report_date IS NOT NULL
            AND (sheet = 'vaccinations' OR (sheet = 'deaths' AND continent IS NOT NULL))),
    deaths AS (
        SELECT continent, location_name, report_date, population
        FROM entries WHERE sheet = 'deaths'),
    vaccinations AS (
        SELECT location_name, report_date, new_vaccinations
        FROM entries WHERE sheet = 'vaccinations'),
    daily AS (
        SELECT location_name, report_date, count_if(sheet = 'deaths') AS reports,
            sum(new_vaccinations) FILTER (WHERE sheet = 'vaccinations') AS doses
        FROM entries GROUP BY location_name, report_date
        HAVING reports > 0 AND bool_or(sheet = 'vaccinations')),
    rolling AS (
        SELECT location_name AS place, report_date AS day,
            sum(reports * doses) OVER (
                PARTITION BY location_name ORDER BY report_date) AS rolling_vaccinations
        FROM daily)
    SELECT /*+ MERGE(rolling, vaccinations) */
        continent, location_name, report_date, population, new_vaccinations,
        rolling_vaccinations, try_divide(rolling_vaccinations, population) * 100 AS percent_vaccinated
    FROM deaths JOIN rolling ON location_name <=> place AND report_date <=> day
    JOIN vaccinations USING (location_name, report_date)"""

# Listed in creation order: the age group views depend on the first two.
REPORT_VIEWS = {
    "report_customers": CUSTOMER_REPORT_SQL,
    "report_products": PRODUCT_REPORT_SQL,
    "product_analysis_by_year": PRODUCTS_BY_YEAR_SQL,
    "product_category_analysis_by_year": CATEGORIES_BY_YEAR_SQL,
    "age_group_spending": AGE_GROUP_SPENDING_SQL,
    "age_group_report": AGE_GROUP_PRODUCTS_SQL,
    "PercentPopulationVaccinated": ROLLING_VACCINATIONS_SQL,
}


def publish_report_views(
    spark: SparkSession, namespace: str = "gold", today: str | None = None
) -> None:
    """Create or replace the seven report views. Missing source tables are created empty.

    Args:
        today: Reference date for age and recency, as yyyy-mm-dd. Defaults to the current date at
            query time.
    """
    metastore.create_tables(
        spark, namespace, {table: SCHEMAS[table] for table in REPORT_SOURCE_TABLES}
    )
    today_sql = f"DATE '{date.fromisoformat(today)}'" if today else "current_date()"
    for view, template in REPORT_VIEWS.items():
        query = template.format(namespace=namespace, today=today_sql)
        metastore.create_view(spark, f"{namespace}.{view}", query)
