"""The forecast in plain DuckDB SQL, with a row for every month. The tests compare both forms."""

CATEGORY_SALES_FORECAST = """
WITH calendar AS (
    SELECT date_trunc('month', min(order_date)) AS first_month,
           date_diff('month', min(order_date), max(order_date)) + 1 AS months
    FROM fact_sales),
sold AS (
    SELECT category, date_diff('month', first_month, order_date) AS t, sum(sales_amount) AS sales
    FROM fact_sales JOIN dim_products USING (product_key), calendar
    WHERE order_date IS NOT NULL AND category <> 'n/a' GROUP BY ALL),
grid AS (SELECT DISTINCT category, unnest(range(months)) AS t FROM sold, calendar),
fitted AS (
    SELECT category, regr_slope(coalesce(sales, 0), t) AS slope,
           regr_intercept(coalesce(sales, 0), t) AS intercept
    FROM grid LEFT JOIN sold USING (category, t) GROUP BY ALL)
SELECT category, (first_month + to_months(t::INT))::DATE AS forecast_month,
       intercept + slope * t AS forecast_sales, slope AS monthly_trend
FROM (SELECT *, unnest(range(months, months + 3)) AS t FROM fitted, calendar WHERE months > 1)"""
