"""Test that persistent report views are correct in other sessions, including after a reload."""

from functools import partial

from tallyhouse.plans.epidemic.duckdb_sql import EPIDEMIC_ROLLING_VACCINATIONS
from tallyhouse.plans.sales import duckdb_sql as sales_sql
from tallyhouse.plans.warehouse.report_views import (
    REPORT_SOURCE_TABLES,
    REPORT_VIEWS,
    publish_report_views,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.metastore import create_namespace, truncate_and_load
from tests.awkward_tables import DAY, customer, deaths, product, sale, vaccination_row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)

SQL_BY_VIEW = {
    "report_customers": sales_sql.CUSTOMER_REPORT,
    "report_products": sales_sql.PRODUCT_REPORT,
    "product_analysis_by_year": sales_sql.PRODUCT_SALES_BY_YEAR,
    "product_category_analysis_by_year": sales_sql.CATEGORY_SALES_BY_YEAR,
    "age_group_spending": sales_sql.AGE_GROUP_SPENDING,
    "age_group_report": sales_sql.AGE_GROUP_PRODUCTS,
    "PercentPopulationVaccinated": EPIDEMIC_ROLLING_VACCINATIONS,
}


def test_views_reflect_reloads_in_other_sessions(
    spark, awkward_dir, sample_dir, tmp_path
):
    def assert_view_matches_sql(view, data_dir):
        assert_matches_sql(
            spark.newSession().table(f"lasting.{view}"), data_dir, SQL_BY_VIEW[view]
        )

    create_namespace(spark, "lasting", str(tmp_path))
    publish_report_views(spark, "lasting")
    publish_report_views(spark, "lasting", today="2025-01-01")
    for data_dir in (awkward_dir, sample_dir):
        for table in REPORT_SOURCE_TABLES:
            truncate_and_load(read_table(spark, data_dir, table), f"lasting.{table}")
        run_concurrently(
            spark,
            *(
                partial(assert_view_matches_sql, view, data_dir)
                for view in REPORT_VIEWS
            ),
        )


def test_views_match_hand_computed_results(spark, tmp_path):
    rows_by_table = {
        "dim_customers": [
            customer(1, "Al", None, "2006-01-01"),
            customer(2, "Bo", "C", "2005-12-31"),
        ],
        "dim_products": [
            product(1, "Cap", "Wear", "Hats", 1),
            product(2, "Cap", None, "Hats", 1),
        ],
        "fact_sales": [
            sale("A", 1, 1, "2023-01-31", 9999, 2),
            sale("B", 1, 1, "2024-01-01", 1, 1),
            sale("C", 2, 2, "2024-06-01", -7, 0),
            sale("D", 2, 2, None, 2, 5),
            sale("E", 9, 9, "2024-12-31", 50, 4),
        ],
        "epidemic_days": [
            *[deaths("Isle", "2021-01-01", "North", 200.0, 0.0, "0")] * 2,
            deaths("Isle", "2021-01-02", "North", 0.0, 0.0, "0"),
            deaths("North", "2021-01-01", None, 200.0, 0.0, "0"),
            *(
                vaccination_row(location, "2021-01-01", " 5 ")
                for location in ("Isle", "North")
            ),
            vaccination_row("Isle", "2021-01-02", "n/a"),
        ],
    }
    expected = {
        "customer_name, age, customer_segment, recency, avg_monthly_spend FROM report_customers": [
            ("Al ", 19, "VIP", 12, 833),
            ("Bo C", 20, "New", 7, -7),
            (" ", None, "New", 1, 50),
        ],
        "product_key, product_segment, avg_selling_price, avg_order_revenue FROM report_products": [
            (1, "Mid-Range", 2500.3, 5000),
            (2, "Low-Performer", None, -7),
            (None, "Low-Performer", 12.5, 50),
        ],
        "* FROM product_analysis_by_year": [
            (2023, 1, "Cap", 9999, 9993, 1),
            (2024, 1, "Cap", 1, 9993, 1),
            (2024, 2, "Cap", -7, 9993, 1),
            (2024, 9, None, 50, 50, 2),
        ],
        "* FROM product_category_analysis_by_year": [
            (2023, "Wear", 9999, 10_000, 1),
            (2024, "Wear", 1, 10_000, 1),
        ],
        "* FROM age_group_spending": [
            ("Under 20", 10_000, 2, 5000),
            ("20-29", -5, 2, -2),
        ],
        "age_group, category, product_name, product_quantity, product_rank FROM age_group_report": [
            ("Under 20", "Wear", "Cap", 3, 1),
            ("20-29", None, "Cap", 5, 1),
            ("50 and above", None, None, None, 1),
        ],
        "rolling_vaccinations, percent_vaccinated FROM PercentPopulationVaccinated": [
            *[(10, 5.0)] * 2,
            (10, None),
        ],
    }
    create_namespace(spark, "by_hand", str(tmp_path))
    publish_report_views(spark, "by_hand", today="2025-01-01")
    for table, rows in rows_by_table.items():
        truncate_and_load(make_df(spark, rows, table), f"by_hand.{table}")
    reader_session = spark.newSession()
    reader_session.sql("USE by_hand")
    for select_body, rows in expected.items():
        assert_rows_equal(reader_session.sql(f"SELECT {select_body}"), rows)


def test_views_use_adaptive_skew_joins_with_default_settings(spark, tmp_path):
    def load_table(table, *exprs):
        truncate_and_load(
            spark.range(0, 40_000, 1, 8).selectExpr(*exprs), f"skewed.{table}"
        )

    def get_skew_joins(view):
        df = reader_session.table(f"skewed.{view}").selectExpr("max(xxhash64(*))")
        df.collect()
        final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
        return [line for line in final_plan.splitlines() if "Join(skew=true)" in line]

    create_namespace(spark, "skewed", str(tmp_path))
    publish_report_views(spark, "skewed")
    date_expr = "DATE '2021-01-01'"
    skewed_key_expr = "if(id < 400, id div 2, 0)"
    load_table("dim_customers", "id AS customer_key")
    key_exprs = (f"{skewed_key_expr} AS customer_key", "xxhash64(id) AS product_key")
    load_table("fact_sales", *key_exprs, f"{date_expr} AS order_date")
    sheet_expr = "if(id < 400 AND id % 2 = 0, 'vaccinations', 'deaths') AS sheet"
    location_exprs = (
        f"{skewed_key_expr} AS location_name",
        f"{date_expr} AS report_date",
        "'Here' AS continent",
    )
    load_table(
        "epidemic_days", *location_exprs, sheet_expr, "xxhash64(id) AS population"
    )

    # Use Spark's defaults, with only the size thresholds scaled down to the test data.
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reader_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    reader_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    reader_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    assert any("buyer" in join for join in get_skew_joins("age_group_report"))
    assert len(get_skew_joins("PercentPopulationVaccinated")) == 2


def test_views_do_not_broadcast_tables_based_on_compressed_size(spark, tmp_path):
    def load_table(table, *exprs):
        truncate_and_load(
            spark.range(0, 40_000, 1, 2).selectExpr(*exprs), f"packed.{table}"
        )

    create_namespace(spark, "packed", str(tmp_path))
    publish_report_views(spark, "packed")
    load_table("dim_customers", "id AS customer_key")
    load_table("dim_products", "id AS product_key")
    load_table("fact_sales", "id AS customer_key", "id AS product_key")
    load_table("epidemic_days", "id AS location_name", "'deaths' AS sheet")
    reader_session = spark.newSession()
    plans = {
        view: get_physical_plan(reader_session.table(f"packed.{view}"))
        for view in REPORT_VIEWS
    }
    assert [view for view, plan in plans.items() if "Broadcast" in plan] == []


def test_views_distinguish_null_empty_and_duplicate_keys(spark, tmp_path):
    # Synthetic data. Dimension key constraints are not enforced, so some keys are duplicated or null.
    rows_by_table = {
        "dim_customers": [
            *[customer(1, "Al", "A", "2006-01-01")] * 2,
            customer(2, "Bo", "B", "2000-01-01"),
            customer(3, "Cy", "C", "1990-01-01"),
            {"birthdate": DAY("1980-01-01")},
        ],
        "dim_products": [
            product(1, "Cap", "", "", 1),
            product(2, "Cap", None, None, 1),
            *[product(3, "Pen", "Desk", None, 1)] * 2,
            {"product_name": "Keyless", "category": "Keyless"},
        ],
        "fact_sales": [
            *[sale("A", 1, 1, "2023-01-01", 10, 1)] * 2,
            sale("B", 2, 1, "2024-01-01", 5, 7),
            sale("C", 3, 2, "2024-01-01", 3, 2),
            sale("D", None, 2, "2024-01-01", None, None),
            sale("E", 1, 3, None, 100, 100),
            sale("F", None, None, "2024-01-01", 9, 9),
            sale(None, None, None, None, None, None),
        ],
        "epidemic_days": [
            vaccination_row("Isle", "2021-01-01", "9"),
            deaths("Isle", "2021-01-02", "North", 200.0, 0.0, "0"),
            vaccination_row("Isle", "2021-01-02", ""),
            deaths("Isle", "2021-01-03", None, 200.0, 0.0, "0"),
            vaccination_row("Isle", "2021-01-03", "100"),
            deaths("Isle", "2021-01-04", "North", 200.0, 0.0, "0"),
            {
                **vaccination_row("Isle", "2021-01-04", "100"),
                "sheet": None,
                "continent": "North",
            },
            deaths("Isle", "2021-01-05", "North", 200.0, 0.0, "0"),
            {
                **vaccination_row("Isle", "2021-01-05", "100"),
                "sheet": "deaths",
                "continent": "",
            },
            *(vaccination_row("Isle", "2021-01-05", count) for count in ("5", "7")),
            deaths("Isle", None, "North", 200.0, 0.0, "0"),
            vaccination_row("Isle", None, "100"),
            deaths(None, "2021-01-05", "North", 200.0, 0.0, "0"),
            vaccination_row(None, "2021-01-05", "100"),
        ],
    }
    expected = {
        "* FROM age_group_report": [
            ("Under 20", None, None, "Cap", 14, 14, 14, 1, 1, 1),
            ("Under 20", "", "", "Cap", 4, 4, 4, 2, 2, 2),
            ("20-29", "Desk", None, "Pen", 4, 4, 4, 1, 1, 1),
            ("20-29", None, None, None, None, None, 4, 2, 2, 1),
            ("50 and above", *[None] * 6, 1, 1, 1),
        ],
        "count(*), sum(product_quantity) FROM age_group_report": [(5, 22)],
        "* FROM age_group_spending": [("Under 20", 50, 6, 8), ("20-29", 3, 2, 3)],
        "* FROM product_category_analysis_by_year": [
            (2023, "", 20, 20, 1),
            (2024, "Desk", 6, 6, 2),
        ],
        "continent, new_vaccinations, rolling_vaccinations FROM PercentPopulationVaccinated": [
            ("North", None, None),
            *(
                (continent, count, 24)
                for continent in ("North", "")
                for count in (5, 7)
            ),
        ],
    }
    create_namespace(spark, "odd_keys", str(tmp_path))
    publish_report_views(spark, "odd_keys", today="2025-01-01")
    for table, rows in rows_by_table.items():
        truncate_and_load(make_df(spark, rows, table), f"odd_keys.{table}")
    reader_session = spark.newSession()
    reader_session.sql("USE odd_keys")
    for select_body, rows in expected.items():
        assert_rows_equal(reader_session.sql(f"SELECT {select_body}"), rows)


def test_null_fact_keys_do_not_match_null_dimension_keys(spark, tmp_path):
    def get_row_counts():
        count_queries = (
            f"SELECT '{view}', count(*) FROM keyless.{view}" for view in REPORT_VIEWS
        )
        return dict(spark.newSession().sql(" UNION ALL ".join(count_queries)).collect())

    # Synthetic data.
    rows_by_table = {
        "dim_customers": [{"birthdate": DAY("2000-01-01")}] * 2,
        "dim_products": [{"category": "Keyless"}] * 2,
        "fact_sales": [sale("A", None, None, "2024-01-01", 9, 9)] * 2,
        "epidemic_days": [
            deaths(None, None, "North", 1.0, 0.0, "0"),
            vaccination_row(None, None, "1"),
        ],
    }
    create_namespace(spark, "keyless", str(tmp_path))
    publish_report_views(spark, "keyless")
    zero_counts = dict.fromkeys(REPORT_VIEWS, 0)
    assert get_row_counts() == zero_counts
    for table, rows in rows_by_table.items():
        truncate_and_load(make_df(spark, rows, table), f"keyless.{table}")
    views_with_null_group = (
        "report_customers",
        "report_products",
        "product_analysis_by_year",
        "age_group_report",
    )
    assert get_row_counts() == zero_counts | dict.fromkeys(views_with_null_group, 1)
    assert_rows_equal(
        spark.table("keyless.age_group_report"),
        [("50 and above", *[None] * 6, 1, 1, 1)],
    )
