"""The input tables and their declared schemas. Each is stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.parsing import repartition_if_small
from tallyhouse.sources.pending import read_current_rows

SCHEMAS = {
    "fact_sales": """
        order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE,
        shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT""",
    "dim_customers": """
        customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING,
        last_name STRING, country STRING, marital_status STRING, gender STRING, birthdate DATE,
        create_date DATE, email STRING, phone STRING""",
    "dim_products": """
        product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING,
        category_id STRING, category STRING, subcategory STRING, maintenance STRING, cost INT,
        product_line STRING, start_date DATE""",
    "financial_transactions": """
        transaction_id BIGINT, customer_id BIGINT, supplier_name STRING, transaction_date DATE,
        amount DECIMAL(10,2), currency STRING""",
    "rate_responses": "response_no BIGINT, requested_date DATE, response_body STRING",
    "retail_lines": """
        line_no BIGINT, file_name STRING, order_id STRING, product STRING,
        quantity_ordered STRING, price_each STRING, order_date STRING, purchase_address STRING""",
    "title_records": "record_no BIGINT, raw_record STRING",
    "toll_lines": """
        batch_id BIGINT, batch_date DATE, file_kind STRING, line_no BIGINT, raw_line STRING""",
    "toll_messages": "message_id BIGINT, received_at TIMESTAMP_NTZ, message_text STRING",
    "landing_files": "file_path STRING, folder STRING, file_text STRING",
    "epidemic_days": """
        location_name STRING, report_date DATE, sheet STRING, continent STRING, population DOUBLE,
        total_cases DOUBLE, new_cases DOUBLE, total_deaths STRING, new_deaths STRING,
        new_vaccinations STRING""",
    "employees": """
        employee_id BIGINT, first_name STRING, last_name STRING, age INT, gender STRING,
        birth_date DATE, occupation STRING, salary INT, dept_id BIGINT""",
    "staff_demographics": """
        employee_id BIGINT, first_name STRING, last_name STRING, age INT, gender STRING,
        birth_date DATE""",
    "staff_payroll": """
        employee_id BIGINT, first_name STRING, last_name STRING, occupation STRING, salary INT,
        dept_id BIGINT""",
    "staff_departments": "department_id BIGINT, department_name STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, applying any pending corrections."""
    return read_current_rows(spark, table_path(data_dir, name), SCHEMAS[name])


def read_landed_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for the small files in one landing folder."""
    files = read_table(spark, data_dir, "landing_files").filter(col("folder") == folder)
    return repartition_if_small(files, "file_path").select("file_path", "file_text")
