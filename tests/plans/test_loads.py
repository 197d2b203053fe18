"""Test batch loads end to end, from files on disk to stored tables. All data is synthetic."""

import csv
import uuid
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.operators.routing import RejectedInputError
from tallyhouse.plans.finance import duckdb_sql as finance_sql
from tallyhouse.plans.finance.loads import FinanceWarehouse, load_finance_warehouse
from tallyhouse.plans.measurements.convert import LoadReport, load_measurements
from tallyhouse.plans.measurements.queries import measurements_convert_load
from tallyhouse.plans.retail.lines import CSV_HEADERS, load_shop_files
from tallyhouse.plans.sales import duckdb_sql as sales_sql
from tallyhouse.plans.sales.star import TABLES
from tallyhouse.plans.staff.upkeep import (
    DEMOGRAPHICS_SCHEMA,
    PurgeReport,
    purge_retired_staff,
)
from tallyhouse.plans.toll.daily import consolidate_deliveries
from tallyhouse.plans.warehouse import duckdb_sql as warehouse_sql
from tallyhouse.plans.warehouse import silver
from tallyhouse.plans.warehouse.gold import (
    load_star_schema,
    publish_dashboard_views,
    refresh_report_tables,
)
from tallyhouse.plans.warehouse.product_dimension import load_product_dimension
from tallyhouse.plans.warehouse.queries import warehouse_describe
from tallyhouse.sources.datasets import read_table, table_path
from tallyhouse.sources.files import write_csv
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.lines import read_lines, scan_lines
from tallyhouse.sources.tables import ParquetTable
from tests import awkward_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    stopping_at,
    write_files,
    write_parquet,
    write_tables,
)

MEASUREMENTS = [
    ('Ash, "Al"', 1.67, 51.25),
    ("Two\nlines", -0.03, 45.36),
    (None, 1.67, None),
    *[(" Bo & co ", 1.78, 0.0)] * 3,
    *[(None, None, None)] * 3,
]


@pytest.fixture
def landed(tmp_path):
    """Write the edge-case landing table to disk as directories of source files."""
    file_contents = {
        path: text for path, text in awkward_tables.FILES.items() if text is not None
    }
    return write_files(tmp_path / "landed", file_contents)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "the target")


@pytest.fixture
def namespace():
    return f"gold_{uuid.uuid4().hex}"


@pytest.fixture
def exported(spark, awkward_dir, tmp_path):
    for table in TABLES:
        write_csv(
            read_table(spark, awkward_dir, table), f"{tmp_path}/exported/{table}.csv"
        )
    return f"{tmp_path}/exported"


def read_csv_rows(directory):
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for path in files
        for row in csv.reader(path.read_text().splitlines(keepends=True))
    ]


def test_star_schema_load_is_lossless_and_idempotent(
    spark, exported, namespace, target
):
    for _ in range(2):
        load_star_schema(spark, exported, namespace, target, multiline=True)
    for table in TABLES:
        assert_rows_equal(
            spark.table(f"{namespace}.{table}"), awkward_tables.TABLES[table]
        )


def test_star_schema_load_handles_existing_files_not_in_catalog(
    spark, exported, target
):
    load_star_schema(spark, exported, "earlier_session", target, multiline=True)
    star = load_star_schema(spark, exported, "later_session", target, multiline=True)
    assert_rows_equal(star.sales, awkward_tables.SALES)


@pytest.mark.parametrize(
    "line",
    [
        "A,1,1,,,,2147483648,1,1",
        "A,1.5,1,,,,1,1,1",
        "A,1,1,2024-02-30,,,1,1,1",
        "A,1,1,2024,,,1,1,1",
        "A,1",
    ],
)
def test_star_schema_load_fails_on_malformed_record(
    spark, exported, namespace, target, line
):
    header = ",".join(read_csv_rows(f"{exported}/fact_sales.csv")[0])
    write_files(exported, {"fact_sales.csv/more.csv": f"{header}\n{line}\n"})
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_RECORD"):
        load_star_schema(spark, exported, namespace, target, multiline=True)


def test_failed_load_preserves_existing_rows(spark, exported, namespace, target):
    load_star_schema(spark, exported, namespace, target, multiline=True)
    write_files(exported, {"fact_sales.csv/more.csv": "another,header\n1,2\n"})
    with pytest.raises((Py4JJavaError, PySparkException), match="more.csv"):
        load_star_schema(spark, exported, namespace, target, multiline=True)
    assert_rows_equal(spark.table(f"{namespace}.fact_sales"), awkward_tables.SALES)


def test_dashboard_views_reflect_reloaded_tables(spark, exported, namespace, target):
    def get_total_sales():
        metrics_df = spark.table(f"{namespace}.key_metrics")
        return metrics_df.filter("measure_name = 'Total Sales'").first().measure_value

    load_star_schema(spark, exported, namespace, target, multiline=True)
    publish_dashboard_views(spark, namespace)
    assert get_total_sales() == sum(line[6] or 0 for line in awkward_tables.SALES)
    one_sale = [awkward_tables.sale("A", 1, 1, None, 7)]
    write_csv(make_df(spark, one_sale, "fact_sales"), f"{exported}/fact_sales.csv")
    load_star_schema(spark, exported, namespace, target, multiline=True)
    assert get_total_sales() == 7
    assert_rows_equal(
        spark.table(f"{namespace}.revenue_by_customer"), [(1, "Ava", "Oak", 7)]
    )


def test_refresh_overwrites_report_tables(
    spark, awkward_dir, exported, namespace, target
):
    load_star_schema(spark, exported, namespace, target, multiline=True)
    for as_of_date in ("2040-06-01", "2025-01-01"):
        refresh_report_tables(spark, namespace, as_of=as_of_date)
    sql_by_table = {
        "snapshot_customers": sales_sql.CUSTOMER_REPORT,
        "snapshot_age_group_products": sales_sql.AGE_GROUP_PRODUCTS,
    }
    for table, sql in sql_by_table.items():
        assert_matches_sql(spark.table(f"{namespace}.{table}"), awkward_dir, sql)


def test_warehouse_describe_returns_catalog_metadata(spark, empty_dir):
    expected = [
        (table, column, position, data_type, "EXTERNAL", True)
        for table in TABLES
        for position, (column, data_type) in enumerate(
            spark.read.parquet(table_path(empty_dir, table)).dtypes, start=1
        )
    ]
    assert_rows_equal(warehouse_describe(spark, empty_dir), expected)


def test_warehouse_describe_reflects_schema_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    warehouse_describe(spark, data_dir)
    write_parquet(
        table_path(data_dir, "dim_products"), [], "product_key BIGINT, colour STRING"
    )
    metadata_df = warehouse_describe(spark, data_dir).filter(
        "table_name = 'dim_products'"
    )
    assert_rows_equal(
        metadata_df.select("column_name"), [("product_key",), ("colour",)]
    )


def test_product_dimension_loads_from_directories(spark, awkward_dir, landed, target):
    for _ in range(2):
        products_df = load_product_dimension(
            spark, f"{landed}/crm", f"{landed}/erp", target
        )
        assert_matches_sql(
            products_df, awkward_dir, warehouse_sql.PRODUCT_DIMENSION_BUILD
        )
    assert_rows_equal(
        products_df.select(
            "product_key", "product_name", "category", "product_line", "start_date"
        ),
        [
            (1, "B", "Boat", "m", None),
            (2, "New", "Camp", "Road", date(2021, 1, 1)),
            (3, "Short", None, "n/a", None),
        ],
    )
    assert spark.read.parquet(f"{target}/bronze/crm_products").count() == 8
    assert spark.read.parquet(f"{target}/silver/crm_products").count() == 7


@pytest.mark.parametrize("sheet", [False, True])
def test_finance_warehouse_loads_from_directories(
    spark, awkward_dir, landed, target, sheet
):
    tables = ("financial_transactions", "dim_customers")
    source_paths = [table_path(awkward_dir, name) for name in tables]
    rates_path = (
        f"{landed}/rates" if sheet else table_path(awkward_dir, "rate_responses")
    )
    for _ in range(2):
        loaded_df = load_finance_warehouse(
            spark,
            *source_paths,
            rates_path,
            f"{landed}/suppliers",
            target,
            sheet,
            encoding="UTF-8",
        )
    sheet_rates_sql = finance_sql.FINANCE_SHEET_RATES_LOAD
    daily_rates_sql = finance_sql.FINANCE_WAREHOUSE_LOAD
    assert_matches_sql(
        loaded_df, awkward_dir, sheet_rates_sql if sheet else daily_rates_sql
    )
    missing_supplier_rows = read_csv_rows(f"{target}/missing_suppliers_csv")
    assert sorted(row[0] for row in missing_supplier_rows) == ["30", "50", "60", "95"]
    assert {len(row) for row in missing_supplier_rows} == {13}
    assert spark.read.parquet(f"{target}/rejected_suppliers").count() == 5
    assert spark.read.parquet(f"{target}/rejected_rates").count() == (2 if sheet else 3)


def test_finance_warehouse_loads_from_jdbc_query(
    spark, awkward_dir, landed, target, database
):
    transactions_df = read_table(spark, awkward_dir, "financial_transactions")
    int_id_df = transactions_df.withColumn(
        "transaction_id", transactions_df.transaction_id.cast("int")
    )
    JdbcTable(spark, database, "payments").replace(int_id_df)
    loaded_df = load_finance_warehouse(
        spark,
        f"{database}#(SELECT * FROM payments) booked",
        table_path(awkward_dir, "dim_customers"),
        table_path(awkward_dir, "rate_responses"),
        f"{landed}/suppliers",
        target,
    )
    assert_matches_sql(loaded_df, awkward_dir, finance_sql.FINANCE_WAREHOUSE_LOAD)


def test_quotes_are_recorded_before_inversion(spark, target):
    response = (1, date(2024, 1, 6), '{"base":"USD","rates":{"EUR":0.8}}')
    responses_df = make_df(spark, [response], "rate_responses")
    rates_df = FinanceWarehouse(target, strict=True).load_rates(responses_df)
    assert_rows_equal(rates_df, [(1, "EUR", "USD", 1.25, date(2024, 1, 6))])
    expected_quote = ["1", "USD", "EUR", "0.8", "2024-01-06"]
    assert read_csv_rows(f"{target}/quotes_csv") == [rates_df.columns, expected_quote]


def test_strict_load_rejects_invalid_input_and_leaves_table_unchanged(
    spark, awkward_dir, landed, target
):
    responses_df = read_table(spark, awkward_dir, "rate_responses")
    FinanceWarehouse(target).load_rates(responses_df)
    strict_warehouse = FinanceWarehouse(target, strict=True)
    with pytest.raises(RejectedInputError, match="code_too_long"):
        strict_warehouse.load_rates(responses_df.filter("response_no IN (1, 6)"))
    with pytest.raises(RejectedInputError, match="no usable quote"):
        strict_warehouse.load_rates(responses_df.filter("response_no > 6"))
    with pytest.raises(RejectedInputError, match="suppliers"):
        strict_warehouse.load_suppliers(read_lines(spark, f"{landed}/suppliers"))
    _, expected_rates = run_duckdb_query(awkward_dir, finance_sql.EXCHANGE_RATES_LOAD)
    assert_rows_equal(spark.read.parquet(f"{target}/rates"), expected_rates)
    assert not Path(target, "suppliers").exists()


def test_measurements_load_from_landing_table(spark, awkward_dir):
    assert_rows_equal(measurements_convert_load(spark, awkward_dir), MEASUREMENTS)


def test_measurements_load_ignores_own_output_in_source_directory(
    spark, tmp_path, target
):
    file_names = ("a.csv", "b.json", "c.xml", "d.csv.bak")
    file_contents = {
        name: awkward_tables.FILES[f"people/{name}"] for name in file_names
    }
    source_dir = write_files(tmp_path / "in", file_contents)
    for _ in range(2):
        assert load_measurements(spark, source_dir, source_dir, target) == LoadReport(
            len(MEASUREMENTS)
        )
    assert_rows_equal(spark.read.parquet(target), MEASUREMENTS)
    assert ['Ash, "Al"', "1.67", "51.25"] in read_csv_rows(
        f"{source_dir}/transformed_data.csv"
    )


def test_shop_files_are_merged_in_order(spark, tmp_path, target, tiny_splits):
    header = ",".join(CSV_HEADERS.values())
    format_line = '{},"Screen, 24""",2,1.5,01/02/23 03:04,"1 Elm St, Town, QA 1"'.format
    file_contents = {
        "01.csv": "\n".join([header, *map(format_line, range(1, 21))]),
        "02.csv": "\r\n".join([header, ",,,,,", format_line(22)]),
        ".03.csv": "\n".join([header, format_line(0)]),
        "README.txt": "not data",
    }
    lines_df = load_shop_files(
        spark, write_files(tmp_path / "shops", file_contents), target
    )
    assert_rows_equal(
        lines_df.select("line_no", "order_id", "product", "sales", "city"),
        [(n, str(n), 'Screen, 24"', 3.0, "Town  (QA)") for n in [*range(1, 21), 22]],
    )
    merged_rows = read_csv_rows(f"{target}/merged_csv")
    assert merged_rows[0] == list(CSV_HEADERS.values()) and [""] * 6 in merged_rows
    with pytest.raises(ValueError, match="_04.csv"):
        load_shop_files(
            spark, write_files(tmp_path / "shops", {"_04.csv": header}), target
        )


def write_source_batch(source_dir, day, batch_id, vehicle_type):
    file_contents = {
        "vehicles.csv": f"1,noon,42,{vehicle_type},2,KC200\n2,later\n",
        "plazas.tsv": "1\tnoon\t42\tcar\t2\t4000\tPZ1\r\n",
        "payments.txt": f"{awkward_tables.PAYMENT_LINE_PREFIX}TAG KC200\n",
        "notes.txt": "three\nstray\nlines\n",
    }
    return write_files(
        source_dir / f"batch_date=2024-03-0{day}/batch_id={batch_id}", file_contents
    )


def test_retried_toll_batch_overwrites_only_its_own_partition(spark, tmp_path, target):
    def read_batch(batch_id):
        rows = read_csv_rows(f"{target}/consolidated_csv/batch_id={batch_id}")
        return [row for row in rows if row[0] != "line_no"]

    def make_expected_rows(vehicle_type):
        first_row = [
            "1",
            "1",
            "noon",
            "42",
            vehicle_type,
            "2",
            "4000",
            "PZ1",
            "TAG",
            "KC200",
        ]
        return [first_row, ["2", "2", "later", *[""] * 7]]

    for batch_id, vehicle_type in [(1, "car"), (2, "bus"), (2, "van")]:
        report_df = consolidate_deliveries(
            spark, write_source_batch(tmp_path, 1, batch_id, vehicle_type), target
        )
        assert_rows_equal(report_df, [(batch_id, date(2024, 3, 1), 2, 1, 1, 3, 2, 1)])
    assert [read_batch(1), read_batch(2)] == [
        make_expected_rows("CAR"),
        make_expected_rows("VAN"),
    ]


def test_toll_load_filters_by_date_and_rejects_duplicate_file_types(
    spark, tmp_path, target
):
    def load_batches(*dates):
        return consolidate_deliveries(
            spark, str(tmp_path / "in"), target, *dates
        ).select("batch_id")

    batch_dirs = [
        write_source_batch(tmp_path / "in", day, 10 + day, "car") for day in (1, 2, 3)
    ]
    write_files(batch_dirs[2], {"payments-again.txt": "x"})
    assert_rows_equal(load_batches("2024-03-01", "2024-03-02"), [(11,), (12,)])
    assert_rows_equal(load_batches("2024-03-09"), [])
    assert len(list(Path(target).glob("consolidated_csv/batch_id=*"))) == 2
    with pytest.raises(ValueError, match="payments-again.txt"):
        load_batches("2024-03-03")


def test_toll_load_scans_only_date_partitions_containing_its_batches(
    spark, tmp_path, target, monkeypatch
):
    def scan_lines_spy(spark, folders, **options):
        scanned_partitions.extend(Path(folder).name for folder in folders)
        return scan_lines(spark, folders, **options)

    source_dir = tmp_path / "the 100% tolls"
    scanned_partitions = []
    for day in (1, 2, 4):
        write_source_batch(source_dir, day, 10 + day, "car")
    for day, batch_id in [(2, 11), (3, 12)]:
        write_files(
            source_dir / f"batch_date=2024-03-0{day}/batch_id={batch_id}",
            {"late.txt": "x"},
        )
    monkeypatch.setattr("tallyhouse.plans.toll.daily.scan_lines", scan_lines_spy)
    report_df = consolidate_deliveries(spark, str(source_dir), target, "2024-03-02")
    assert_rows_equal(report_df, [(12, date(2024, 3, 2), 2, 1, 1, 4, 2, 1)])
    assert scanned_partitions == ["batch_date=2024-03-02", "batch_date=2024-03-03"]


def test_cleansing_recovers_from_crash_and_is_idempotent(spark, awkward_dir, tmp_path):
    source_paths = [table_path(awkward_dir, name) for name in TABLES]
    target_paths = [str(tmp_path / name) for name in ("clean", "quarantine")]
    with stopping_at(silver, "replace_table", call=2), pytest.raises(SimulatedCrash):
        silver.cleanse_sales_lines(spark, *source_paths, *target_paths)
    for _ in range(2):
        cleansed_df = silver.cleanse_sales_lines(spark, *source_paths, *target_paths)
        assert_matches_sql(cleansed_df, awkward_dir, warehouse_sql.SALES_LINES_CLEANSE)


def test_interrupted_purge_recovers_without_data_loss(spark, target):
    staff = [(n, "A", "B", age, None, None) for n, age in enumerate([59, None, 60, 61])]
    write_parquet(f"{target}/staff.parquet", staff, DEMOGRAPHICS_SCHEMA)
    assert purge_retired_staff(spark, target, age_limit=61) == PurgeReport(1)
    with stopping_at(ParquetTable, "_publish"), pytest.raises(SimulatedCrash):
        purge_retired_staff(spark, target)
    assert purge_retired_staff(spark, target) == PurgeReport(0)
    assert_rows_equal(spark.read.parquet(target), staff[:2])
