"""Check queries against hand-computed results for nulls, ties and boundaries. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.operators.profiling import column_profile
from tests.awkward_tables import (
    PAYMENT_LINE_PREFIX,
    customer,
    payment,
    product,
    sale,
    title,
)
from tests.support import assert_rows_equal, make_df, write_tables

JAN, FEB, MARCH, APRIL, MAY, JUNE = (date(2024, month, 1) for month in range(1, 7))
DAY_1, DAY_2, DAY_3 = (date(2021, 1, day) for day in (1, 2, 3))


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_results(tables, **expected):
        data_dir = write_tables(tmp_path, tables)
        for name, rows in expected.items():
            assert_rows_equal(discover_queries()[name](spark, data_dir), rows)

    return assert_query_results


def test_salary_adjustments_and_rankings(check):
    employees = [
        (1, "F", 45_000, 6),
        (2, "F", 45_000, 1),
        (3, "F", 30_000, None),
        (4, "F", None, 6),
    ]
    employees.append((5, None, 45_001, 6))
    rows = [
        (n, "A", "B", None, gender, None, None, *job_fields)
        for n, gender, *job_fields in employees
    ]
    check(
        {"employees": rows},
        salary_adjustments=[
            (1, "A", "B", 45_000, None, Decimal("4500.00")),
            (2, "A", "B", 45_000, None, None),
            (3, "A", "B", 30_000, Decimal("32100.00"), None),
            (4, "A", "B", None, None, None),
            (5, "A", "B", 45_001, Decimal("47251.05"), Decimal("4500.10")),
        ],
        salary_standings=[
            (1, "F", 45_000, 41_250.25, 40_000.0, 45_000, 1, 1, 1),
            (2, "F", 45_000, 41_250.25, 40_000.0, 90_000, 2, 1, 1),
            (3, "F", 30_000, 41_250.25, 40_000.0, 120_000, 3, 3, 2),
            (4, "F", None, 41_250.25, 40_000.0, 120_000, 4, 4, 3),
            (5, None, 45_001, 41_250.25, 45_001.0, 45_001, 1, 1, 1),
        ],
    )


def test_epidemic_metrics(check):
    rows = [
        ("Estates", DAY_1, "deaths", "North", 200.0, 0.0, 0.0, "n/a", "n/a"),
        *[("Estates", DAY_2, "deaths", "North", 200.0, 50.0, 50.0, " 10 ", "+10")] * 2,
        ("Estates", DAY_3, "deaths", "North", 0.0, 40.0, -20.0, "9", "0"),
        ("World", DAY_1, "deaths", None, 10.0, 90.0, 90.0, "99", "99"),
    ]
    doses = [
        ("Estates", DAY_1, "n/a"),
        ("Estates", DAY_2, "5"),
        ("Estates", DAY_3, None),
    ]
    rows += [
        (*key, "vaccinations", *[None] * 6, n)
        for *key, n in [*doses, ("World", DAY_1, "7")]
    ]
    check(
        {"epidemic_days": rows},
        epidemic_case_fatality=[
            ("Estates", DAY_1, 0.0, None, None),
            *[("Estates", DAY_2, 50.0, 10, 20.0)] * 2,
            ("Estates", DAY_3, 40.0, 9, 22.5),
        ],
        epidemic_infection_share=[
            ("Estates", DAY_1, 200.0, 0.0, 0.0),
            *[("Estates", DAY_2, 200.0, 50.0, 25.0)] * 2,
            ("Estates", DAY_3, 0.0, 40.0, None),
            ("World", DAY_1, 10.0, 90.0, 900.0),
        ],
        epidemic_peak_infection=[
            ("Estates", 200.0, 50.0, 25.0),
            ("Estates", 0.0, 40.0, None),
            ("World", 10.0, 90.0, 900.0),
        ],
        epidemic_peak_deaths=[("location", "Estates", 10), ("continent", "North", 10)],
        epidemic_global_fatality=[(80.0, 20, 25.0)],
        epidemic_rolling_vaccinations=[
            ("North", "Estates", DAY_1, 200.0, None, None, None),
            *[("North", "Estates", DAY_2, 200.0, 5, 10, 5.0)] * 2,
            ("North", "Estates", DAY_3, 0.0, None, 10, None),
        ],
    )


def test_year_over_year_and_category_share(check):
    products = [product(1, "Oar", "Boat", None, 1), product(2, None, "n/a", None, 1)]
    sales = [
        sale("A", 1, 1, "2021-12-31", -4),
        sale("B", 1, 1, "2023-01-01", 1),
        sale("C", 1, 1, "2024-01-01", None),
        sale("D", 2, 1, "2024-01-01", 1),
        sale("E", 9, 1, "2024-01-01", 2),
        sale("F", None, 1, None, 800),
    ]
    check(
        {"dim_products": products, "fact_sales": sales},
        product_year_over_year=[
            (2021, "Oar", -4, -1, -3, "Below Avg", None, None, "No Change"),
            (2023, "Oar", 1, -1, 2, "Above Avg", -4, 5, "Increase"),
            (2024, "Oar", None, -1, None, "Avg", 1, None, "No Change"),
            (2024, None, 3, 3, 0, "Avg", None, None, "No Change"),
        ],
        category_share=[
            ("Boat", -3, 800, -0.38),
            ("n/a", 1, 800, 0.13),
            (None, 802, 800, 100.25),
        ],
    )


def test_quarterly_top_products_and_sales_forecast(check):
    products = [product(1, "Oar", "Boat", None, 1), product(2, "Peg", "n/a", None, 1)]
    lines = [
        (1, 1, 0, 9),
        (1, 3, 6, 9),
        (2, 1, 1, 5),
        (2, 2, 1, 4),
        (2, 3, 1, 3),
        (9, 1, 1, None),
    ]
    sales = [
        sale("A", key, 1, f"2024-0{month}-28", *measures)
        for key, month, *measures in lines
    ]
    check(
        {"dim_products": products, "fact_sales": sales},
        quarter_top_products=[
            (1, 1, "Oar", 9, 18, 30, 1, 1),
            (1, 3, "Oar", 9, 18, 30, 1, 1),
            (1, 1, "Peg", 5, 12, 30, 2, 1),
            (1, 2, "Peg", 4, 12, 30, 3, 1),
        ],
        category_sales_forecast=[
            ("Boat", APRIL, 8.0, 3.0),
            ("Boat", MAY, 11.0, 3.0),
            ("Boat", JUNE, 14.0, 3.0),
        ],
    )


def test_cohort_retention(check):
    lines = [
        (1, "01-31", 1),
        (1, "01-31", 1),
        (2, "01-01", 5),
        (1, "03-01", None),
        (9, "01-01", 7),
    ]
    sales = [sale("A", 1, key, f"2024-{day}", amount) for key, day, amount in lines]
    check(
        {
            "dim_customers": [customer(n, "A", "B", None) for n in (1, 2)],
            "fact_sales": sales,
        },
        customer_cohort_retention=[
            (JAN, 0, 2, 2, 100.0, 7),
            (JAN, 2, 2, 1, 50.0, None),
        ],
    )


def test_exchange_rate_gaps_and_supplier_spend(check):
    responses = [
        (n, JAN, f'{{"base":"USD","rates":{{"EUR":{n / 2}}}}}') for n in (1, 2)
    ]
    payments = [
        payment(1, 101, "Acme", "2024-01-01", "10.00", "EUR"),
        payment(2, 101, "ACME", "2024-01-31", "-3.00", "EUR"),
        payment(3, 101, "acme", "2024-02-01", None, "usd"),
        payment(4, 999, "Acme", None, "7.00", None),
    ]
    customers = [customer(1, "A", "B", None)]
    check(
        {
            "rate_responses": responses,
            "financial_transactions": payments,
            "dim_customers": customers,
        },
        rate_coverage_gaps=[
            ("EUR", JAN, 2, 1, Decimal("-3.00")),
            ("usd", FEB, 1, 1, None),
            (None, None, 1, 1, Decimal("7.00")),
        ],
        supplier_monthly_spend=[
            ("acme", JAN, 2, 1, 17.0, 17.0),
            ("acme", FEB, 1, 1, None, 17.0),
        ],
    )


def test_price_response(check):
    lines = [
        ("Cup", "5", "1"),
        ("Cup", " 1 ", "3.0"),
        ("Cup", "x", "9"),
        *[("Pot", "2", "4")] * 2,
    ]
    rows = [(n, "a.csv", "1", *line) for n, line in enumerate(lines)]
    hidden_file_row = (9, ".a.csv", "1", "Cup", "50", "50")
    check(
        {"retail_lines": [*rows, hidden_file_row]},
        retail_price_response=[("Cup", 2, -2.0, 7.0)],
    )


def test_toll_row_id_mismatches(check):
    files = {
        "vehicle": ["1,a", "2", " ,c"],
        "plaza": [" 1\ta", "02", "3"],
        "payment": ["   1", "2"],
    }
    rows = [
        (7, JAN, kind, *line)
        for kind, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    mismatches = [
        (7, 2, "2", "02", "2", "different"),
        (7, 3, None, "3", None, "missing"),
    ]
    check({"toll_lines": rows}, toll_file_mismatches=mismatches)


def test_date_added_parsing(check):
    invalid_dates = [
        "Mar 7, 2022",
        "February 30, 2022",
        "March 7, 22",
        "March 7, 2022 x",
        "2022-02-30",
        "",
    ]
    dates = ["2020-1-2", " mARCH 7, 2022", "May 07, 2022", *invalid_dates]
    records = [title("s0", added="1999-01-01")]
    records += [title(f"s{n}", added=day) for n, day in enumerate(dates)]
    expected = [(2020, "Movie", 1, 1), (2022, "Movie", 2, 3), (None, "Movie", 6, None)]
    check({"title_records": enumerate(records)}, catalogue_additions_by_year=expected)


def test_travel_times(check):
    trips = {
        # A duplicate event, two plazas with the same timestamp, and a repeated plaza that is not skipped.
        1: [
            ("07:00:00", 1),
            ("07:00:00", 1),
            ("07:00:10", 3),
            ("07:00:10", 2),
            ("07:00:20", 3),
        ],
        2: [("07:59:59", 1), ("08:29:59", 2), ("09:00:00", 1)],
        3: [("07:10:00", 1), ("07:10:20", 2), ("07:10:50", 1)],
        4: [("07:10:00", 1), ("07:10:30", 2), ("23:59:59", 5)],
    }
    messages = [
        f"Tue Mar  5 {time} 2024,{n},car,{plaza}"
        for n in trips
        for time, plaza in trips[n]
    ]
    messages += [
        "Wed Mar  6 00:29:59 2024,4,van,6",
        "Wed Mar  6 00:30:00 2024,4,van,7",
        "no,passage",
    ]
    check(
        {
            "toll_messages": [
                (n, None, message) for n, message in enumerate(reversed(messages))
            ]
        },
        toll_plaza_travel_times=[
            (1, 2, 7, 4, 465.0, 20, 1800),
            (2, 1, 7, 1, 30.0, 30, 30),
            (5, 6, 23, 1, 1800.0, 1800, 1800),
            (6, 7, 0, 1, 1.0, 1, 1),
        ],
    )


def test_column_profile(spark):
    rows = [
        (9, "n/a", FEB, None),
        (10, "", None, None),
        (10, "N/A", JAN, None),
        (9, "é", FEB, None),
    ]
    df = make_df(spark, rows, "number INT, `a.text` STRING, day DATE, count BIGINT")
    expected = [
        ("number", 4, 0, 0, 2, "9", "10", "9", 2),
        ("a.text", 4, 0, 2, 4, "", "é", "", 1),
        ("day", 4, 1, 0, 2, "2024-01-01", "2024-02-01", "2024-02-01", 2),
        ("count", 4, 4, 0, 0, None, None, None, 0),
    ]
    assert_rows_equal(column_profile(df), expected)


def test_customer_flow(check):
    orders = {-1: ["01", "02", "02"], 63: ["01", "04"], 64: ["02"], None: ["05"]}
    lines = [
        sale("A", 1, key, f"2024-{month}-28", 1)
        for key in orders
        for month in orders[key]
    ]
    check(
        {"fact_sales": [*lines, sale("A", 1, 7, None, 1)]},
        customer_flow_by_period=[
            ("month", JAN, 2, 2, 0, 0),
            ("month", FEB, 2, 1, 1, 0),
            ("month", APRIL, 1, 0, 0, 1),
            ("month", MAY, 0, 0, 0, 0),
            ("quarter", JAN, 3, 3, 0, 0),
            ("quarter", APRIL, 1, 0, 1, 0),
            ("year", JAN, 3, 3, 0, 0),
        ],
    )


def test_all_order_line_quarantine_reasons(check):
    reason_by_line = {
        ("A", 1, 1, FEB, FEB, MARCH, 6, 2, 3): None,
        ("B", 1, 1, FEB, None, None, 0, 0, 3): None,
        (None, 9, 9, FEB, JAN, JAN, 7, 2, 3): "missing_value",
        ("C", 1, 1, FEB, FEB, FEB, 6, 2, None): "missing_value",
        ("D", 9, 9, FEB, JAN, JAN, 7, 2, 3): "unknown_customer",
        ("E", 9, 1, FEB, JAN, JAN, 7, 2, 3): "unknown_product",
        ("F", 1, 1, FEB, JAN, MARCH, 7, 2, 3): "date_order",
        ("G", 1, 1, FEB, None, JAN, 6, 2, 3): "date_order",
        ("H", 1, 1, FEB, FEB, FEB, -2, 2, 2**31 - 1): "amount_mismatch",
    }
    check(
        {
            "fact_sales": [*reason_by_line] * 2,
            "dim_customers": [customer(1, "A", "B", None)],
            "dim_products": [product(1, "P", None, None, 1)],
        },
        sales_lines_cleanse=[
            (*line, 2, reason) for line, reason in reason_by_line.items()
        ],
    )


def test_cost_segments_and_maintenance_product_buyers(check):
    costs = [99, 100, 500, 501, 1000, 1001, None]
    maintenance_flags = ["Yes", "yes", "No", None, "Yes", "No", "No"]
    purchases = [(0, 1), (4, 1), (1, 2), (3, 3), (0, 9)]
    check(
        {
            "dim_products": [
                product(n, "P", None, None, costs[n], maintenance_flags[n])
                for n in range(7)
            ],
            "dim_customers": [customer(key, "A", "B", None) for key in (1, 2, 3)],
            "fact_sales": [sale("A", *keys, None, 1) for keys in purchases],
        },
        product_cost_segments=[
            ("Below 100", 1),
            ("100-500", 2),
            ("500-1000", 2),
            ("Above 1000", 2),
        ],
        maintenance_product_buyers=[(1, "C1", "Avaria", "c1@example.test")],
    )


def test_customer_name_fields(check):
    customers = [
        customer(1, " áBa\t", "Oak", "0999-05-01"),
        customer(2, "Ada", None, None),
    ]
    derived_fields = (" áBa", "áBa\t", " áBz\t", 4, False, False)
    check(
        {"dim_customers": [*customers, customer(3, None, "Elm", None)]},
        customer_name_fields=[
            (1, 6, " ÁBA\t", " ába\t", "áBa\t", *derived_fields, " áBa\t Oak", "0999"),
            (2, 3, "ADA", "ada", "Ada", "Ada", "Ada", "Adz", 1, True, True, None, None),
            (3, *[None] * 12),
        ],
    )


def test_warehouse_overview_sales_trends_and_dimension_members(check):
    product_attrs = {
        1: ("P", "n/a"),
        2: ("P", "n/a"),
        3: (None, "Z"),
        4: ("Q", None),
        5: ("R", "Y"),
    }
    tables = {
        "dim_products": [
            product(key, *attrs, None, 1) for key, attrs in product_attrs.items()
        ],
        "dim_customers": [
            customer(1, "A", "B", "1960-12-31", country="b"),
            customer(2, "A", "B", "2000-01-01", country="C"),
            customer(3, "A", "B", None, country=None),
        ],
        "fact_sales": [
            sale("A", 1, 1, "2023-12-31", 4, price=-1),
            sale("A", 2, 9, "2024-01-01", 6, price=-2),
            sale("a", 3, None, "2024-01-31", 10, quantity=None),
            sale(None, 4, 9, "2024-01-31", 99),
            sale("B", 5, None, "2024-02-01", None, quantity=None),
            sale("C", 3, 2, None, 1000),
        ],
    }
    age_stats = (date(1960, 12, 31), date(2000, 1, 1), 65, 25)
    check(
        tables,
        warehouse_overview=[
            (date(2023, 12, 31), FEB, 2, 1119, 4, -1, 5, 4, 3, 4, 3, *age_stats)
        ],
        monthly_sales_trend=[
            (date(2023, 12, 1), 2023, 12, "2023-Dec", 4, 1, 1),
            (JAN, 2024, 1, "2024-Jan", 115, 1, 2),
            (FEB, 2024, 2, "2024-Feb", None, 0, None),
        ],
        category_sales_by_year=[
            (2023, "n/a", 4, 10, 1),
            (2024, "n/a", 6, 10, 1),
            (2024, "Z", 10, 10, 1),
            (2024, "Y", None, None, 2),
        ],
        dimension_members=[
            *(
                ("country", n, name, None, None, None)
                for n, name in enumerate([None, "C", "b"], 1)
            ),
            ("product", 1, None, None, None, "Q"),
            ("product", 2, None, "Y", None, "R"),
            ("product", 3, None, "Z", None, None),
            ("product", 4, None, "n/a", None, "P"),
        ],
    )


def test_consecutive_employee_pairs_and_occupation_pay_stats(check):
    employees = [
        (1, 40, None, 1),
        (2, 41, None, 2),
        (3, None, None, None),
        (5, 40, "cook", 9),
    ]
    employees += [(7, None, "Cook", 9), (8, 60, "cook ", None)]
    check(
        {
            "employees": [
                (n, "A", f"B{n}", age, None, None, *job_fields, 1)
                for n, age, *job_fields in employees
            ]
        },
        employee_neighbour_pairs=[
            (n, "A", f"B{n}", n + 1, "A", f"B{n + 1}") for n in (1, 2, 7)
        ],
        occupation_pay_stats=[
            (None, None, 3, 40, 41, 40.5, 2, 1, 2, 3, Decimal("1.50")),
            ("cook ", None, 1, 60, 60, 60.0, 0, None, None, None, None),
        ],
    )


def test_plaza_payment_summary_and_rate_request_dates(check):
    vehicle_types = {1: "car", 2: "CAR"}
    lines = [
        (1, FEB, "vehicle", n, f"{n},noon,42,{vehicle_types[n]},2,K")
        for n in vehicle_types
    ]
    lines += [(1, JAN, "plaza", n, f"{n}\tnoon\t42\tcar\t2\t4000\tP") for n in (1, 2)]
    lines += [
        (1, FEB, "payment", n, f"{PAYMENT_LINE_PREFIX}TAG KC200") for n in (1, 2, 3)
    ]
    dates = ["2024-01-06", "2024-01-06", None, "0999-02-03"]
    check(
        {
            "toll_lines": lines,
            "financial_transactions": [
                payment(n, 1, "S", dates[n], None, None) for n in range(4)
            ],
        },
        toll_plaza_payment_summary=[
            (JAN, "4000", "CAR", "TAG", 2, 1),
            (FEB, None, None, "TAG", 1, 0),
        ],
        rate_request_dates=[("2024-01-06",), ("0999-02-03",)],
    )
