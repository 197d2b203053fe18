"""Test how many times the report views scan their source tables. All data is synthetic."""

import pytest

from tallyhouse.plans.warehouse.report_views import publish_report_views
from tallyhouse.sources.metastore import create_namespace, truncate_and_load
from tests.support import measured, get_physical_plan

SALES_LINE_COUNT = 20_000


@pytest.fixture(scope="module")
def cost_of(spark, tmp_path_factory):
    def load_table(table, num_rows, *exprs):
        truncate_and_load(
            spark.range(0, num_rows, 1, 2).selectExpr(*exprs), f"costs.{table}"
        )

    def measure_query(query):
        reader_session = spark.newSession()
        reader_session.sql("USE costs")
        with measured(spark) as metrics:
            reader_session.sql(query).collect()
        return metrics

    create_namespace(spark, "costs", str(tmp_path_factory.mktemp("costs")))
    publish_report_views(spark, "costs")
    load_table("dim_customers", 200, "id AS customer_key")
    load_table(
        "dim_products",
        100,
        "id AS product_key",
        "id % 3 AS category",
        "id AS product_name",
    )
    key_exprs = ("id % 200 AS customer_key", "id div 200 AS product_key")
    load_table(
        "fact_sales",
        SALES_LINE_COUNT,
        *key_exprs,
        "DATE '2021-01-01' AS order_date",
        "1 AS quantity",
    )
    location_exprs = (
        "id div 2 AS location_name",
        "DATE '2021-01-01' AS report_date",
        "'Here' AS continent",
    )
    load_table(
        "epidemic_days",
        SALES_LINE_COUNT,
        *location_exprs,
        "if(id % 2 = 0, 'vaccinations', 'deaths') AS sheet",
    )
    return measure_query


@pytest.mark.parametrize(
    "columns", ["sum(product_quantity)", "max(category_rank)", "*"]
)
def test_age_group_report_aggregates_sales_once_for_any_projection(cost_of, columns):
    # The customer and product reports each add one scan of the sales lines.
    assert (
        cost_of(f"SELECT {columns} FROM age_group_report")["read"] // SALES_LINE_COUNT
        == 3
    )


@pytest.mark.parametrize(
    "views, passes",
    [
        (("product_analysis_by_year", "product_category_analysis_by_year"), 1),
        # One scan per view, plus one per underlying report.
        (("age_group_spending", "age_group_report"), 4),
    ],
)
def test_views_in_one_query_reuse_common_subplans(cost_of, views, passes):
    query = " UNION ALL ".join(f"SELECT max(xxhash64(*)) FROM {view}" for view in views)
    assert cost_of(query)["read"] // SALES_LINE_COUNT == passes


@pytest.mark.usefixtures("cost_of")
def test_age_group_views_in_one_query_reuse_customer_report_join(spark):
    views = ("age_group_spending", "age_group_report")
    counts_df = spark.sql(
        " UNION ALL ".join(f"SELECT count(*) FROM costs.{view}" for view in views)
    )
    counts_df.collect()
    final_plan = get_physical_plan(counts_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("ShuffledHashJoin [customer_key") == 1


def test_age_group_report_joins_sales_to_customers_in_one_shuffle(spark, cost_of):
    # The customer and product reports each add one shuffle of the sales lines.
    assert (
        cost_of("SELECT * FROM age_group_report")["shuffled"] // SALES_LINE_COUNT == 3
    )
    plan = get_physical_plan(spark.table("costs.age_group_report"))
    assert plan.count("costs.dim_customers") == plan.count("costs.dim_products") > 0


def test_daily_totals_of_both_epidemic_sheets_share_one_scan(cost_of):
    # Each sheet is also scanned separately for its own columns.
    assert (
        cost_of("SELECT * FROM PercentPopulationVaccinated")["read"] // SALES_LINE_COUNT
        == 3
    )
