"""Salary adjustments, rankings and summary statistics."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    row_number,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import rounded_quotient
from tallyhouse.operators.aggregates import with_global_aggregates
from tallyhouse.operators.lookups import enrich, summary_lookup
from tallyhouse.operators.ordering import range_partition_id, ranks_from_counts
from tallyhouse.sources.workspace import materialize

MONEY_TYPE = "decimal(14,2)"

# Salaries below the threshold get a larger raise than those above it. The policy does not cover
# salaries exactly at the threshold.
RAISE_SALARY_THRESHOLD = 45_000
RAISE_FACTOR_BELOW = Decimal("1.07")
RAISE_FACTOR_ABOVE = Decimal("1.05")

BONUS_DEPT_ID = 6
BONUS_RATE = Decimal("0.10")


def compute_salary_adjustments(employees: DataFrame) -> DataFrame:
    """Compute each employee's new salary and bonus to the cent, or null where no rule applies."""
    salary = col("salary")
    raise_factor = when(salary > RAISE_SALARY_THRESHOLD, RAISE_FACTOR_ABOVE).when(
        salary < RAISE_SALARY_THRESHOLD, RAISE_FACTOR_BELOW
    )
    bonus = when(col("dept_id") == BONUS_DEPT_ID, salary * BONUS_RATE)
    return employees.select(
        "employee_id",
        "first_name",
        "last_name",
        "salary",
        (salary * raise_factor).cast(MONEY_TYPE).alias("new_salary"),
        bonus.cast(MONEY_TYPE).alias("bonus"),
    )


def compute_salary_rankings(
    employees: DataFrame, group_col: str = "gender"
) -> DataFrame:
    """Return each salary with the overall and group averages, a running total and its ranks.

    One group may contain half of all employees, so row-level windows are also partitioned by block
    (an ID range). Cross-block values are derived from row counts per group, block and salary.
    """
    salaries = employees.select("employee_id", group_col, "salary")
    with_block = salaries.withColumn(
        "block", range_partition_id(salaries, "employee_id")
    )
    block_keys = [group_col, "block"]
    salary_keys = [group_col, "salary"]
    count_keys = [group_col, "block", "salary"]
    counts = materialize(with_block.groupBy(*count_keys).agg(count("*").alias("heads")))
    total_salary = F.sum(col("salary") * col("heads"))
    salary_count = F.sum(when(col("salary").isNotNull(), col("heads")))

    def sum_preceding_blocks(value_col: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("block")
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    group_window = Window.partitionBy(group_col)
    group_avg = try_divide(
        F.sum("pay").over(group_window), F.sum("earners").over(group_window)
    )
    block_totals = counts.groupBy(*block_keys).agg(
        total_salary.alias("pay"), salary_count.alias("earners")
    )
    block_offsets = block_totals.select(
        *block_keys,
        sum_preceding_blocks("pay", group_col).alias("paid"),
        group_avg.alias("mean"),
    )
    cross_block_stats = enrich(
        counts.withColumn(
            "tied", coalesce(sum_preceding_blocks("heads", *salary_keys), lit(0))
        ),
        summary_lookup(
            ranks_from_counts(counts, "salary", "heads", [group_col]), salary_keys
        ),
        summary_lookup(block_offsets, block_keys),
    )
    local_running_total = F.sum("salary").over(
        Window.partitionBy(*block_keys).orderBy("employee_id")
    )
    local_tie_offset = (
        row_number().over(Window.partitionBy(*count_keys).orderBy("employee_id")) - 1
    )
    local_stats = with_block.withColumn("own_pay", local_running_total).withColumn(
        "own_ties", local_tie_offset
    )
    joined = enrich(local_stats, summary_lookup(cross_block_stats, count_keys))
    overall_avg = counts.agg(
        try_divide(total_salary, salary_count).alias("overall_avg_salary")
    )
    return with_global_aggregates(joined, overall_avg).select(
        *salaries.columns,
        "overall_avg_salary",
        col("mean").alias(f"{group_col}_avg_salary"),
        coalesce(col("paid") + col("own_pay"), "paid", "own_pay").alias(
            "running_salary"
        ),
        (col("rank") + col("tied") + col("own_ties")).alias("salary_position"),
        col("rank").alias("salary_rank"),
        col("dense_rank").alias("salary_dense_rank"),
    )


def filter_high_earners(
    employees: DataFrame, min_salary: int, employee_id: Column | int | None = None
) -> DataFrame:
    """Return pay records with a salary of at least ``min_salary``, optionally for one employee."""
    high_earners = employees.filter(col("salary") >= min_salary)
    if employee_id is not None:
        high_earners = high_earners.filter(col("employee_id") == employee_id)
    return high_earners.select(
        "employee_id", "first_name", "last_name", "occupation", "salary", "dept_id"
    )


def build_high_earner_lists(
    employees: DataFrame, thresholds: Iterable[int]
) -> dict[str, DataFrame]:
    """Return the high earners for each salary threshold, keyed by ``at_least_<threshold>``."""
    return {
        f"at_least_{threshold}": filter_high_earners(employees, threshold)
        for threshold in thresholds
    }


def compute_occupation_stats(
    employees: DataFrame, older_than: float | None = None
) -> DataFrame:
    """Compute age and salary statistics per occupation and gender.

    If ``older_than`` is set, only groups whose average age exceeds it are returned.
    """
    stats = employees.groupBy("occupation", "gender").agg(
        count("*").alias("employees"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        avg("age").alias("avg_age"),
        count("salary").alias("salary_count"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum("salary").alias("total_salary"),
        rounded_quotient(F.sum("salary"), count("salary"), 2)
        .cast(MONEY_TYPE)
        .alias("avg_salary"),
    )
    return stats if older_than is None else stats.filter(col("avg_age") > older_than)


def summarize_pay_by_gender(employees: DataFrame) -> DataFrame:
    """Compute average salary by gender, both per employee and with occupations weighted equally.

    The difference between the two shows how much of a pay gap is due to the occupation mix.
    """
    avg_salary = rounded_quotient(F.sum("total_salary"), F.sum("salary_count"), 2)
    return (
        compute_occupation_stats(employees)
        .groupBy("gender")
        .agg(
            count("*").alias("occupations"),
            F.sum("employees").alias("employees"),
            avg_salary.cast(MONEY_TYPE).alias("avg_salary"),
            avg(try_divide("total_salary", "salary_count")).alias(
                "avg_occupation_salary"
            ),
            avg("min_age").alias("avg_youngest_age"),
        )
    )
