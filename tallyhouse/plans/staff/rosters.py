"""Reports that combine staff data from separate tables.

``demographics`` has one row per ``employee_id`` and ``payroll`` has one row per job held. Either may
contain employees missing from the other. ``departments`` has one ``department_name`` per ``dept_id``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhouse.operators.lookups import Lookup, enrich, hot_key_condition
from tallyhouse.operators.sizing import prepare_join_side, estimate_num_partitions

NAME_COLUMNS = ["first_name", "last_name"]

# Join type for each ``listed_in`` option, with payroll on the left and demographics on the right.
JOIN_TYPE_BY_COVERAGE = {"both": "inner", "payroll": "left", "demographics": "right"}


def roster(
    payroll: DataFrame,
    demographics: DataFrame,
    departments: DataFrame,
    listed_in: str = "both",
    department_required: bool = False,
) -> DataFrame:
    """Join pay, demographics and department for staff ``listed_in`` both tables or a named one."""
    pay = payroll.select("employee_id", "occupation", "salary", "dept_id")
    employees = _join_demographics(pay, demographics, JOIN_TYPE_BY_COVERAGE[listed_in])
    return enrich(
        employees, Lookup(departments, ["dept_id"], required=department_required)
    )


def get_department_members(
    demographics: DataFrame, payroll: DataFrame, dept_id: int | Column
) -> DataFrame:
    """Return demographics for employees on the given department's payroll."""
    return demographics.join(
        payroll.filter(col("dept_id") == dept_id), "employee_id", "left_semi"
    )


def get_younger_staff_with_pay(
    demographics: DataFrame,
    payroll: DataFrame,
    born_after: date = date(1985, 1, 1),
    min_salary: int = 50_000,
) -> DataFrame:
    """Return staff born after a date, with their salary if at least ``min_salary``, else null."""
    younger_staff = demographics.filter(col("birth_date") > born_after)
    high_earners = payroll.filter(col("salary") >= min_salary).select(
        "employee_id", "salary"
    )
    return younger_staff.select("employee_id", "gender", "birth_date").join(
        high_earners, "employee_id", "left"
    )


def union_staff_names(
    demographics: DataFrame, payroll: DataFrame, distinct: bool = True
) -> DataFrame:
    """Union the names from both tables, deduplicating them if ``distinct`` is true."""
    names = demographics.select(NAME_COLUMNS).union(payroll.select(NAME_COLUMNS))
    return names.distinct() if distinct else names


def _join_demographics(pay: DataFrame, demographics: DataFrame, how: str) -> DataFrame:
    """Join in partitions of bounded size, using a separate broadcast join for the few hot keys."""
    join_keys = ["employee_id"]
    num_partitions = estimate_num_partitions(pay, demographics)

    def join_partitioned(left: DataFrame, right: DataFrame) -> DataFrame:
        return prepare_join_side(left, join_keys, num_partitions).join(
            prepare_join_side(right, join_keys, num_partitions), join_keys, how
        )

    if (is_hot := hot_key_condition(pay, join_keys, num_partitions)) is None:
        return join_partitioned(pay, demographics)
    hot_joined = pay.filter(is_hot).join(
        broadcast(demographics.filter(is_hot)), join_keys, how
    )
    return join_partitioned(pay.filter(~is_hot), demographics.filter(~is_hot)).union(
        hot_joined
    )
