"""Staff reports and jobs that read the ``employees`` and ``staff_*`` tables from a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.staff import directory, pay, rosters, upkeep
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import new_shared_path
from tallyhouse.streaming.sinks import StreamConfig
from tallyhouse.streaming.sources import stream_table


def salary_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's new salary and bonus."""
    return pay.compute_salary_adjustments(read_table(spark, data_dir, "employees"))


def salary_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary with the overall and gender averages, a running total and its ranks."""
    return pay.compute_salary_rankings(read_table(spark, data_dir, "employees"))


def salary_threshold_lists(
    spark: SparkSession, data_dir: str, high: int = 60_000, low: int = 50_000
) -> DataFrame:
    """List employees at or above each salary threshold, plus the lowest-ID match for ``high``."""
    employees = read_table(spark, data_dir, "employees")
    results = pay.build_high_earner_lists(employees, [high, low])
    min_id = results[f"at_least_{high}"].agg(F.min("employee_id")).scalar()
    results["one_employee"] = pay.filter_high_earners(employees, high, min_id)
    return union_with_label(results, "result_set")


def occupation_pay_stats(
    spark: SparkSession, data_dir: str, older_than: float = 40
) -> DataFrame:
    """Summarize age and pay per occupation and gender where average age exceeds ``older_than``."""
    return pay.compute_occupation_stats(
        read_table(spark, data_dir, "employees"), older_than
    )


def gender_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average salary by gender, across employees and across occupations."""
    return pay.summarize_pay_by_gender(read_table(spark, data_dir, "employees"))


def employee_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return older or highly paid employees, labelled by cohort."""
    return directory.label_cohorts(read_table(spark, data_dir, "employees"))


def employee_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee an age band: up to 30, 31 to 50, or over 50."""
    return directory.assign_age_bands(read_table(spark, data_dir, "employees"))


def employee_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predefined employee searches by name, birth date, gender and salary."""
    employees = read_table(spark, data_dir, "employees")
    results = {
        "name_starts_with_a": directory.search(employees, name_like="a%"),
        "three_letter_a_name": directory.search(employees, name_like="a__"),
        "born_after_1985": directory.search(employees, born_after=date(1985, 1, 1)),
        "mid_pay_not_female": directory.search(
            employees, not_gender="Female", salary_range=(50_000, 70_000)
        ),
    }
    return union_with_label(results, "search")


def employee_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gift-exchange pairs by matching each employee to the next consecutive ID."""
    return directory.pair_by_id_offset(read_table(spark, data_dir, "employees"))


def employee_directory_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full staff directory, numbered by gender and age, both descending."""
    order = [desc("gender"), desc("age")]
    return directory.sort_directory(read_table(spark, data_dir, "employees"), order)


def employee_directory_page(
    spark: SparkSession, data_dir: str, size: int = 2, offset: int = 3
) -> DataFrame:
    """Return one page of employees ordered by first name (rows 4 and 5 by default)."""
    employees = read_table(spark, data_dir, "employees")
    return directory.get_directory_page(employees, size, offset, order=["first_name"])


def employee_insert_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pay records into a new demographics table as stub rows and return its contents."""
    base_path = new_shared_path(spark, "staff")
    table = ParquetTable(spark, f"{base_path}/demographics", upkeep.DEMOGRAPHICS_SCHEMA)
    payroll_stream = stream_table(spark, data_dir, "employees")
    stream_config = StreamConfig(f"{base_path}/progress")
    upkeep.propagate_inserts(
        payroll_stream, table.create_if_missing(), stream_config
    ).awaitTermination()
    return table.read()


def staff_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rosters of employees in all three tables, in payroll, and in demographics."""
    demographics, payroll = _read_staff_tables(spark, data_dir)
    departments = read_table(spark, data_dir, "staff_departments")
    tables = (
        payroll,
        demographics,
        departments.withColumnRenamed("department_id", "dept_id"),
    )
    results = {
        "complete": rosters.roster(*tables, department_required=True),
        "payroll": rosters.roster(*tables, listed_in="payroll"),
        "demographics": rosters.roster(*tables, listed_in="demographics"),
    }
    return union_with_label(results, "roster")


def department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics for employees in the payroll department with the lowest ID."""
    demographics, payroll = _read_staff_tables(spark, data_dir)
    return rosters.get_department_members(
        demographics, payroll, payroll.agg(F.min("dept_id")).scalar()
    )


def younger_staff_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees born after 1985-01-01, left-joined to their salaries of at least 50,000."""
    return rosters.get_younger_staff_with_pay(*_read_staff_tables(spark, data_dir))


def staff_name_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names across the payroll and demographics tables."""
    return rosters.union_staff_names(*_read_staff_tables(spark, data_dir))


def _read_staff_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("staff_demographics", "staff_payroll")
    ]
