"""Tests for atomic reloads, bucketed joins and stored functions. All data is synthetic."""

import re
import uuid
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, spark_partition_id

from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.catalogue import duckdb_sql as catalogue_sql
from tallyhouse.plans.catalogue.published import (
    publish_catalogue,
    read_published_catalogue,
    title_credits,
)
from tallyhouse.plans.catalogue.reports import titles_by_country_and_genre
from tallyhouse.plans.catalogue.store import CatalogueStore
from tallyhouse.plans.sales import duckdb_sql as sales_sql
from tallyhouse.plans.sales.customers import customer_report
from tallyhouse.plans.sales.exploration import enrich_lines
from tallyhouse.plans.sales.products import product_report
from tallyhouse.plans.sales.star import Star
from tallyhouse.plans.staff.routines import publish_payroll_report
from tallyhouse.plans.warehouse.gold import write_star_schema
from tallyhouse.sources.buckets import BucketedRows, BucketSpec
from tallyhouse.sources.datasets import SCHEMAS, read_table
from tallyhouse.sources.metastore import (
    create_namespace,
    create_tables,
    truncate_and_load,
)
from tallyhouse.sources.reloads import Load, list_old_loads
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    measured,
    get_physical_plan,
    collect_rows,
    settings,
    stopping_at,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "the 100% folder")


@pytest.fixture
def namespace(spark, folder):
    name = f"tables_{uuid.uuid4().hex}"
    create_namespace(spark, name, folder)
    schemas = {"items": "id BIGINT, code VARCHAR(3)", "owners": "id BIGINT, age INT"}
    create_tables(spark, name, schemas)
    return name


def test_reload_writes_each_row_once_and_does_not_affect_active_readers(
    spark, namespace, folder
):
    table = f"{namespace}.items"
    truncate_and_load(spark.range(3), table)
    snapshot_df = spark.newSession().table(table)
    with measured(spark) as metrics:
        truncate_and_load(spark.range(1000), table)
    assert (metrics["written"], metrics["shuffled"]) == (1000, 0)
    assert (snapshot_df.count(), spark.table(table).count()) == (3, 1000)
    [old_path] = list_old_loads(spark, table)
    assert (
        old_path.startswith(f"file:{folder}/")
        and spark.read.parquet(old_path).count() == 3
    )


def test_interrupted_or_failed_reload_preserves_existing_rows(spark, namespace, folder):
    table = f"{namespace}.items"
    truncate_and_load(make_df(spark, [(1, "old")], "id INT, code STRING"), table)
    with stopping_at(Load, "publish"), pytest.raises(SimulatedCrash):
        truncate_and_load(spark.range(9), table)
    with pytest.raises((Py4JJavaError, PySparkException), match="EXCEED_LIMIT_LENGTH"):
        truncate_and_load(make_df(spark, [("four",)], "code STRING"), table)
    assert_rows_equal(spark.table(table), [(1, "old")])
    assert (
        spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").count() == 2
    )

    create_namespace(spark, f"{namespace}_later", folder)
    create_tables(spark, f"{namespace}_later", {"items": "id BIGINT, code VARCHAR(3)"})
    assert_rows_equal(spark.table(f"{namespace}_later.items"), [(1, "old")])


def test_bucket_spec_persists_across_reloads_and_catalogs_until_overridden(
    spark, namespace
):
    table = f"{namespace}.items"
    for bucket_spec, num_buckets in [
        (BucketSpec("id", 4), 4),
        (None, 4),
        (BucketSpec("id", 3), 3),
    ]:
        truncate_and_load(spark.range(50), table, bucket_spec)
        assert BucketedRows.of(spark, table).buckets == ("id", num_buckets)
        assert len(spark.table(table).inputFiles()) == num_buckets
        spark.sql(f"DROP TABLE {table}")
        create_tables(spark, namespace, {"items": "id BIGINT, code VARCHAR(3)"})
        assert_rows_equal(spark.table(table).filter("id = 17"), [(17, None)])


@pytest.mark.parametrize("required", [False, True])
def test_bucketed_join_avoids_shuffle_and_distributes_skewed_key(
    spark, namespace, at_scale, required
):
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN id % 1000 WHEN 1 THEN NULL ELSE 7 END"
    ).alias("id")
    items_df = spark.range(40_000).select(join_key)
    owners_df = spark.range(500).withColumn("age", lit(30))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000"}):
        truncate_and_load(items_df, f"{namespace}.items", BucketSpec("id", 6))
    truncate_and_load(owners_df, f"{namespace}.owners", BucketSpec("id", 6))
    lookup = Lookup(spark.table(f"{namespace}.owners"), ["id"], required)
    joined_df = BucketedRows.of(spark, f"{namespace}.items").enrich(lookup).drop("code")
    with measured(spark) as metrics:
        actual = collect_rows(joined_df)
    assert metrics["shuffled"] == 0
    assert_rows_equal(
        items_df.join(owners_df, "id", "inner" if required else "left"), actual
    )
    partition_counts_df = (
        joined_df.filter("id = 7").groupBy(spark_partition_id()).count()
    )
    hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert max(hot_key_counts) <= sum(hot_key_counts) / 2


def test_bucketed_fact_joins_customers_without_shuffle(
    spark, sample_dir, namespace, at_scale
):
    star = write_star_schema(Star.read(spark, sample_dir), namespace, buckets=16)
    joined_df = star.sales_with(
        star.sales.columns, Lookup(star.customers, ["customer_key"])
    )
    plan = get_physical_plan(joined_df)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    check = partial(assert_matches_sql, data_dir=sample_dir)
    check(enrich_lines(star), statement=sales_sql.SALES_LINES_ENRICHED)
    check(customer_report(star), statement=sales_sql.CUSTOMER_REPORT)
    check(product_report(star), statement=sales_sql.PRODUCT_REPORT)


def test_published_bridge_tables_join_shows_without_shuffle(
    spark, awkward_dir, namespace, folder, at_scale
):
    CatalogueStore(spark, f"{folder}/loaded").load(
        read_table(spark, awkward_dir, "title_records")
    )
    publish_catalogue(spark, f"{folder}/loaded", 4, namespace)
    report_df = titles_by_country_and_genre(read_published_catalogue(spark, namespace))
    credits_df = title_credits(spark, "cast_member", namespace)
    for df in (report_df, credits_df):
        assert not re.search(
            r"Exchange hashpartitioning\(\w*show_id", get_physical_plan(df)
        )
    assert_matches_sql(
        report_df, awkward_dir, catalogue_sql.TITLES_BY_COUNTRY_AND_GENRE
    )
    credits_sql = (
        f"SELECT * EXCLUDE (dimension) FROM ({catalogue_sql.CATALOGUE_TITLE_CREDITS})"
    )
    assert_matches_sql(
        credits_df, awkward_dir, f"{credits_sql} WHERE dimension = 'cast_member'"
    )


def test_salary_table_functions_accept_arguments_from_another_session(spark, namespace):
    def make_payroll_row(employee_id, salary):
        return employee_id, "A", "B", None, salary, 1

    def run_report(function_call):
        session = spark.newSession()
        session.sql(f"USE {namespace}")
        return session.sql(f"SELECT * FROM {function_call}")

    payroll_table = f"{namespace}.payroll"
    schema = f"{SCHEMAS['staff_payroll']}, minimum INT"
    create_tables(spark, namespace, {"payroll": schema})
    for _ in range(2):
        publish_payroll_report(spark, namespace, payroll_table)
    assert_rows_equal(run_report("high_salaries(0)"), [])
    rows = [
        make_payroll_row(1, 60_000),
        make_payroll_row(1, 60_000),
        make_payroll_row(2, 59_999),
        make_payroll_row(2, 10),
        make_payroll_row(3, None),
    ]
    truncate_and_load(make_df(spark, rows, "staff_payroll"), payroll_table)
    assert_rows_equal(run_report("high_salaries(60000)"), rows[:2])
    assert_rows_equal(
        run_report("high_salaries(employee => 2, minimum => 0)"), rows[2:4]
    )
    assert_rows_equal(run_report("high_salaries(NULL, NULL)"), [])
    list_counts_df = run_report("salary_lists()").groupBy("list_name").count()
    assert_rows_equal(list_counts_df, [("at_least_60000", 2), ("at_least_50000", 3)])
    assert "GreaterThanOrEqual(salary,70000)" in get_physical_plan(
        run_report("high_salaries(70000)")
    )
