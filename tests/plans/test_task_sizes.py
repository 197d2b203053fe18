"""Test that task memory stays bounded as tables grow and that results remain correct."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tallyhouse.cli import discover_queries
from tallyhouse.operators import sizing
from tallyhouse.plans.epidemic import duckdb_sql as epidemic_sql
from tallyhouse.plans.sales import duckdb_sql as sales_sql
from tallyhouse.plans.staff import duckdb_sql as staff_sql
from tallyhouse.plans.warehouse import duckdb_sql as warehouse_sql
from tallyhouse.sources.datasets import SCHEMAS, table_path
from tallyhouse.sources.tables import conform_to_schema
from tests.support import assert_matches_sql, assert_rows_equal, measured

QUERIES = discover_queries()


@pytest.fixture
def memory_growth(spark, tmp_path, monkeypatch):
    """Return a function that measures a query's task memory growth ratio for 8x the input rows."""

    def measure_task_memory(query_name, scaled_tables, fixed_tables, num_rows):
        data_dir = str(tmp_path / str(num_rows))
        for table, exprs in (scaled_tables | fixed_tables).items():
            df = spark.range(
                0, num_rows if table in scaled_tables else 100, 1, 1
            ).selectExpr(*exprs)
            conform_to_schema(df, SCHEMAS[table]).write.parquet(
                table_path(data_dir, table)
            )
        with measured(spark) as metrics:
            QUERIES[query_name](spark, data_dir).write.save(
                format="noop", mode="overwrite"
            )
        return metrics["task_memory"]

    def measure_growth(query_name, scaled_tables, **fixed_tables):
        baseline_memory, scaled_memory = (
            measure_task_memory(query_name, scaled_tables, fixed_tables, num_rows)
            for num_rows in (20_000, 160_000)
        )
        return scaled_memory / baseline_memory

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4000)
    return measure_growth


@pytest.fixture(params=["broadcast", "shuffled"])
def assert_right_in_small_tasks(request, spark, awkward_dir, monkeypatch):
    if request.param == "shuffled":
        request.getfixturevalue("at_scale")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    return lambda query_name, sql: assert_matches_sql(
        QUERIES[query_name](spark, awkward_dir), awkward_dir, sql
    )


def test_hot_keys_are_preaggregated_before_repartitioning(spark):
    skewed_df = spark.range(0, 3000, 1, 2).selectExpr(
        "if(id < 1000, id, NULL) AS key", "1 AS copies"
    )
    aggregated_df = sizing.aggregate_by_key(
        skewed_df, ["key"], {"copies": F.sum}, 8, isnull("key")
    )
    with measured(spark) as metrics:
        assert_rows_equal(
            aggregated_df, [(None, 2000), *((key, 1) for key in range(1000))]
        )
    assert metrics["shuffled"] < 1010


DAILY_REPORT_EXPRS = [
    "id div 40 AS location_name",
    "date_add(DATE '2021-01-01', int(id % 40 div 2)) AS report_date",
    "if(id % 2 = 0, 'deaths', 'vaccinations') AS sheet",
    "'North' AS continent",
    "'5' AS new_vaccinations",
]


def test_rolling_vaccinations_memory_is_bounded_as_location_count_grows(memory_growth):
    assert (
        memory_growth(
            "epidemic_rolling_vaccinations", {"epidemic_days": DAILY_REPORT_EXPRS}
        )
        < 1.5
    )


def test_rolling_vaccinations_are_correct_with_small_tasks(assert_right_in_small_tasks):
    expected_sql = epidemic_sql.EPIDEMIC_ROLLING_VACCINATIONS
    assert_right_in_small_tasks("epidemic_rolling_vaccinations", expected_sql)


def test_vaccination_snapshot_memory_is_bounded_as_location_count_grows(memory_growth):
    assert (
        memory_growth(
            "epidemic_vaccination_snapshot", {"epidemic_days": DAILY_REPORT_EXPRS}
        )
        < 1.5
    )


def test_vaccination_snapshot_is_correct_with_small_tasks(assert_right_in_small_tasks):
    expected_sql = epidemic_sql.EPIDEMIC_VACCINATION_SNAPSHOT
    assert_right_in_small_tasks("epidemic_vaccination_snapshot", expected_sql)


SALES_LINE_EXPRS = [
    "id AS order_number",
    "id % 100 AS product_key",
    "id AS customer_key",
    "DATE '2024-01-01' AS order_date",
]
DIMENSION_EXPRS = {
    "dim_customers": ["id AS customer_key"],
    "dim_products": ["id AS product_key"],
}


def test_product_report_memory_is_bounded_as_sales_line_count_grows(memory_growth):
    assert (
        memory_growth(
            "product_report", {"fact_sales": SALES_LINE_EXPRS}, **DIMENSION_EXPRS
        )
        < 1.5
    )


def test_member_reports_are_correct_with_small_tasks(assert_right_in_small_tasks):
    assert_right_in_small_tasks("product_report", sales_sql.PRODUCT_REPORT)
    assert_right_in_small_tasks("customer_report", sales_sql.CUSTOMER_REPORT)


def test_cleansing_memory_is_bounded_as_sales_line_count_grows(memory_growth):
    assert (
        memory_growth(
            "sales_lines_cleanse", {"fact_sales": SALES_LINE_EXPRS}, **DIMENSION_EXPRS
        )
        < 1.5
    )


def test_cleansing_is_correct_with_small_tasks(assert_right_in_small_tasks):
    assert_right_in_small_tasks(
        "sales_lines_cleanse", warehouse_sql.SALES_LINES_CLEANSE
    )


def test_roster_memory_is_bounded_as_staff_count_grows(memory_growth):
    staff_tables = {
        "staff_demographics": [
            "id AS employee_id",
            "'Ann' AS first_name",
            "'Lee' AS last_name",
        ],
        "staff_payroll": ["id AS employee_id", "id % 100 AS dept_id"],
    }
    assert (
        memory_growth(
            "staff_rosters", staff_tables, staff_departments=["id AS department_id"]
        )
        < 1.5
    )


def test_rosters_are_correct_with_small_tasks(assert_right_in_small_tasks):
    assert_right_in_small_tasks("staff_rosters", staff_sql.STAFF_ROSTERS)
