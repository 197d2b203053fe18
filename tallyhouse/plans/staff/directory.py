"""Staff directory reports: sorting, pagination, search, labelling and pairing."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, try_add, when

from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators.ordering import Order, with_position
from tallyhouse.operators.selection import page

PERSON_COLUMNS = ("employee_id", "first_name", "last_name")

SENIOR_AGE = 40
HIGH_SALARY = 70_000

# Maps each age band label to its inclusive upper bound.
AGE_BANDS = {"Young": 30, "Old": 50, "On Death's Door": math.inf}


def sort_directory(employees: DataFrame, order: Order) -> DataFrame:
    """Number all employees from 1 in the given order, breaking ties by ascending ID."""
    return with_position(
        employees.select(*PERSON_COLUMNS, "gender", "age"), [*order, "employee_id"]
    )


def get_directory_page(
    employees: DataFrame, page_size: int, offset: int = 0, order: Order = ()
) -> DataFrame:
    """Return one page of the staff directory.

    Ties are broken by ascending ID, so pages never overlap or skip rows, even without ``order``.
    """
    page_df = page(employees, [*order, "employee_id"], offset, page_size)
    return page_df.select("position", *PERSON_COLUMNS, "age")


def search(
    employees: DataFrame,
    name_like: str | None = None,
    born_after: date | None = None,
    not_gender: str | None = None,
    salary_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Return employees matching all the given filters. Null values never match.

    ``name_like`` is a case-insensitive LIKE pattern for the first name; the range is inclusive.
    """
    matches = employees
    if name_like is not None:
        matches = matches.filter(col("first_name").ilike(name_like))
    if born_after is not None:
        matches = matches.filter(col("birth_date") > born_after)
    if not_gender is not None:
        matches = matches.filter(col("gender") != not_gender)
    if salary_range is not None:
        matches = matches.filter(col("salary").between(*salary_range))
    return matches


def label_cohorts(employees: DataFrame) -> DataFrame:
    """Return the distinct names of older or highly paid employees, with one row per cohort.

    Equivalent to a union of three filtered queries, but scans the table only once.
    """
    is_senior = col("age") > SENIOR_AGE
    cohort_conditions = {
        "Old Lady": is_senior & (col("gender") == "Female"),
        "Old Man": is_senior & (col("gender") == "Male"),
        "Highly Paid Employee": col("salary") >= HIGH_SALARY,
    }
    labels = explode(
        array(
            *(when(condition, label) for label, condition in cohort_conditions.items())
        )
    )
    labelled = employees.select("first_name", "last_name", labels.alias("label"))
    return labelled.filter(col("label").isNotNull()).distinct()


def assign_age_bands(employees: DataFrame) -> DataFrame:
    """Assign each employee an age band, or null if their age is null."""
    band_conditions = {
        label: col("age") <= max_age for label, max_age in AGE_BANDS.items()
    }
    return employees.select(
        *PERSON_COLUMNS, "age", first_matching_label(band_conditions).alias("age_band")
    )


def pair_by_id_offset(employees: DataFrame, offset: int = 1) -> DataFrame:
    """Pair each employee with the one whose ID is exactly ``offset`` higher, if that ID exists."""

    def select_for_role(role: str) -> DataFrame:
        column_names = (f"{role}_id", f"{role}_first_name", f"{role}_last_name")
        return employees.select(*PERSON_COLUMNS).toDF(*column_names)

    join_condition = try_add("giver_id", lit(offset)) == col("receiver_id")
    return select_for_role("giver").join(select_for_role("receiver"), join_condition)
