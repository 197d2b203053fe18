"""High-salary reports exposed to SQL clients as table functions in the catalog.

    USE staff;
    SELECT * FROM high_salaries(60000);
    SELECT * FROM high_salaries(minimum => 50000, employee => 17);
    SELECT * FROM salary_lists(70000, 50000);

Spark inlines each call into the query plan, so it reads current payroll data and its arguments are
pushed down to the scan as filters. Spark resolves table functions only in the current namespace.
"""

from pyspark.sql import SparkSession

from tallyhouse.sources import metastore

# Columns shadow parameters of the same name, so the subquery projects only the output columns.
HIGH_SALARIES_SQL = """
    SELECT * FROM (
        SELECT employee_id, first_name, last_name, occupation, salary, dept_id FROM {payroll})
    WHERE salary >= {minimum} AND ({employee} IS NULL OR employee_id = {employee})"""


def publish_payroll_report(spark: SparkSession, namespace: str, payroll: str) -> None:
    """Create or replace the table functions ``high_salaries`` and ``salary_lists``.

    ``high_salaries`` returns pay records with a salary of at least ``minimum``, filtered to one
    ``employee`` unless that argument is null or omitted. ``salary_lists`` returns the results for
    two thresholds, labelled by ``list_name``.

    Args:
        namespace: the namespace to store the functions in; created if it does not exist.
        payroll: the catalog table or view of pay records, as ``<namespace>.<name>``.
    """

    def build_labelled_query(threshold_param: str) -> str:
        subquery = HIGH_SALARIES_SQL.format(
            payroll=payroll, minimum=threshold_param, employee="NULL"
        )
        return (
            f"SELECT 'at_least_' || {threshold_param} AS list_name, * FROM ({subquery})"
        )

    metastore.create_namespace(spark, namespace)
    metastore.create_table_function(
        spark,
        f"{namespace}.high_salaries",
        "minimum INT, employee BIGINT DEFAULT NULL",
        HIGH_SALARIES_SQL.format(
            payroll=payroll, minimum="minimum", employee="employee"
        ),
    )
    metastore.create_table_function(
        spark,
        f"{namespace}.salary_lists",
        "first_minimum INT DEFAULT 60000, second_minimum INT DEFAULT 50000",
        " UNION ALL ".join(
            map(build_labelled_query, ["first_minimum", "second_minimum"])
        ),
    )
