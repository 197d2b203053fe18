"""Test the physical plan properties that queries need to scale to large tables."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tallyhouse.cli import discover_queries
from tallyhouse.operators import lookups
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.plans.sales.age_groups import purchases_from_star
from tallyhouse.plans.sales.star import REPORT_DATE, Star
from tallyhouse.plans.toll.streams import open_passage_table
from tests.support import make_df, get_physical_plan, settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def get_scanned_columns(plan, table):
    schemas = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "name, table, columns",
    [
        ("top_customers", "fact_sales", {"customer_key", "sales_amount"}),
        ("category_share", "dim_products", {"product_key", "category"}),
        (
            "age_group_spending",
            "fact_sales",
            {"customer_key", "order_date", "sales_amount"},
        ),
        ("age_group_spending", "dim_customers", {"customer_key", "birthdate"}),
        ("retail_lines_by_hour", "retail_lines", {"file_name", "order_date"}),
        ("approx_frequent_vehicles", "toll_messages", {"message_text"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, table, columns):
    assert get_scanned_columns(plan_of(name), table) == columns


@pytest.mark.parametrize(
    "name, condition",
    [
        ("customer_report", "IsNotNull(order_date)"),
        ("epidemic_peak_deaths", "EqualTo(sheet,deaths)"),
        ("finance_file_rejects", "EqualTo(folder,suppliers)"),
        ("salary_threshold_lists", "GreaterThanOrEqual(salary,60000)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    assert condition in plan_of(name)


@pytest.mark.parametrize("name", ["movies_in_period", "quarter_top_products"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "customer_report",
        "sales_lines_enriched",
        "supplier_monthly_spend",
        "salary_standings",
    ],
)
def test_unbounded_tables_are_not_broadcast_at_scale(plan_of, at_scale, name):
    assert "Broadcast" not in plan_of(name)


def test_batch_reads_only_affected_partitions(spark, tmp_path):
    table = open_passage_table(spark, str(tmp_path))
    days_df = make_df(spark, [(date(2024, 3, day),) for day in (1, 2, 3)], "day DATE")
    table.append(days_df)
    affected_df = table.read().filter(table.partitions_of(days_df.limit(1)))
    assert re.search(r"PartitionFilters: \[[^\]]*day", get_physical_plan(affected_df))


def test_salted_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, at_scale
):
    skewed_df = spark.range(0, 3000, 1, 6).withColumn(
        "key", greatest(col("id") % 9, lit(3))
    )
    joined_df = enrich(skewed_df, Lookup(spark.range(9).toDF("key"), ["key"]))
    assignments_df = joined_df.select("id", spark_partition_id())
    initial_assignments = sorted(assignments_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(assignments_df.collect()) == initial_assignments


@pytest.mark.parametrize(
    "name", ["customer_report", "product_report", "fewest_order_customers"]
)
def test_member_reports_scan_fact_table_once_after_one_hot_key_sketch(
    plan_of, at_scale, monkeypatch, name
):
    original_fn = lookups.hot_key_copies
    sketch_calls = []
    monkeypatch.setattr(
        lookups,
        "hot_key_copies",
        lambda *args: sketch_calls.append(args) or original_fn(*args),
    )
    assert (
        len(re.findall("FileScan .*fact_sales", plan_of(name)))
        == len(sketch_calls)
        == 1
    )


@pytest.mark.parametrize("name", ["customer_report", "product_report"])
def test_member_reports_count_distinct_integer_keys_with_bitmaps(plan_of, name):
    plan = plan_of(name)
    assert "partial_bit_or" in plan and "Expand" not in plan


def test_age_group_products_scan_fact_table_twice_and_materialize_quantities(
    spark, sample_dir, at_scale
):
    star = Star.read(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_star = replace(
        star, sales=star.sales.mapInArrow(count_rows, star.sales.schema)
    )
    report_df = purchases_from_star(instrumented_star, REPORT_DATE)
    assert report_df.count() and "fact_sales" not in get_physical_plan(report_df)
    assert rows_read.value == 2 * star.sales.count()


def test_aggregates_are_joined_back_without_row_replication(plan_of, at_scale):
    assert "Generate" not in plan_of("product_sales_by_year")


def test_salary_standings_scan_employees_once_without_checkpointing(plan_of, at_scale):
    plan = plan_of("salary_standings")
    assert len(re.findall("FileScan .*employees", plan)) == 1
    assert "ExistingRDD" not in plan and "rangepartitioning" not in plan
