"""Small input tables in which nearly every row is an edge case.

All people, addresses, messages and malformed records are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal

DAY = date.fromisoformat
NOON = datetime(2024, 3, 10, 12)


def sale(order, product_key, customer_key, day, amount, quantity=1, price=None):
    return (
        order,
        product_key,
        customer_key,
        day and DAY(day),
        None,
        None,
        amount,
        quantity,
        price,
    )


def customer(key, first_name, last_name, birthdate, country="Avaria", gender="Female"):
    ids = (key, 100 + key, f"C{key}")
    contact = (f"c{key}@example.test", f"555-{key}")
    return (
        *ids,
        first_name,
        last_name,
        country,
        None,
        gender,
        birthdate and DAY(birthdate),
        None,
        *contact,
    )


def product(key, name, category, subcategory, cost, maintenance="No"):
    return (
        key,
        key,
        f"P{key}",
        name,
        None,
        category,
        subcategory,
        maintenance,
        cost,
        None,
        None,
    )


def payment(transaction_id, customer_id, supplier, day, amount, currency):
    return (
        transaction_id,
        customer_id,
        supplier,
        day and DAY(day),
        amount and Decimal(amount),
        currency,
    )


def title(show_id, kind="Movie", name="T", director="", cast="", **fields):
    defaults = {
        "country": "",
        "added": "",
        "year": "1995",
        "rating": "",
        "duration": "",
        "genre": "",
    }
    values = [
        show_id,
        kind,
        name,
        director,
        cast,
        *{**defaults, "description": "", **fields}.values(),
    ]
    needs_quotes = set(',"\n').intersection
    return ",".join(
        '"' + v.replace('"', '""') + '"' if needs_quotes(v) else v for v in values
    )


def with_row_numbers(rows, start=1):
    return [(row_number, *row) for row_number, row in enumerate(rows, start)]


SALES = [
    sale("A", 1, 1, "2023-01-31", 2500, 2, 1250),
    sale("B", 1, 1, "2024-01-01", 2500, 3, -7),
    sale("C", 2, 2, "2023-01-31", 5000, 0, 2),
    sale("c", 2, 2, "2024-01-01", 1, None, None),
    sale("D", 3, 3, "2023-02-01", 10000, 3, -3),
    sale("E", 4, 3, "2024-01-31", 50000, 3, -4),
    sale("F", 5, 4, "2021-05-05", 50001, 4),
    sale("F", 5, 4, "2024-05-05", -7, 2),
    sale(None, 6, 5, "2022-07-07", None, None),
    sale(None, 7, 6, "2022-07-07", 0),
    sale("G", 8, 7, None, 9),
    sale("G", 8, 1, None, -9, 5),
    sale("H", 98, 98, "2021-10-01", -5),
    sale("H", 99, 99, "2023-10-01", -6),
    sale("H", 99, None, "2023-11-01", 4),
    sale("H", None, 2, "2023-12-01", 4),
    sale("H", None, 2, "2023-12-01", 4),
    sale(None, None, None, None, None, None),
]

CUSTOMERS = [
    customer(1, "Ava", "Oak", "2006-12-31"),
    customer(2, "  anna ", 'Elm, "Jr"', "2005-01-01", "avaria", "n/a"),
    customer(3, None, "Fir", "1976-06-01", None, None),
    customer(4, "Straße", None, "1975-06-01", "n/a", "Male"),
    customer(5, "", "", None, "Österland"),
    customer(6, "A😀x", "Two\r\nLines", "1990-02-28", ""),
    customer(7, "\tÁla", "back\\slash", "1960-01-01"),
    customer(8, "Never", "Bought", "2030-01-01"),
]

PRODUCTS = [
    product(1, "Tent", "Camp", "Gear", 99, "Yes"),
    product(2, "Tent", "Camp", "Gear", 100, "yes"),
    product(3, "tent", "Boat", "Gear", 500),
    product(4, "Oar", "Boat", None, 501),
    product(5, None, "n/a", "Misc", 1000, None),
    product(6, "Idle", "Quiet", "Misc", None),
    product(7, "Free", None, None, 1001),
    product(8, "Undated", "Camp", "Misc", -3, "Yes"),
    product(9, "Unsold", "Attic", "Misc", 0, "Yes"),
]

TRANSACTIONS = [
    payment(10, 101, "Acme", "2023-12-29", "100.00", "EUR"),
    payment(20, 101, "ACME", "2023-12-29", "-0.01", "eur"),
    payment(30, 102, "acme ", "2024-01-02", "99999999.99", "EUR"),
    payment(40, 103, "Quiet Co", "2023-12-30", "5.00", "USD"),
    payment(50, 104, None, None, "7.00", None),
    payment(60, 105, "", "2023-12-29", None, "GBP"),
    payment(70, 106, "Acme", "2024-02-01", "3.00", "JPY"),
    payment(80, 999, "Acme", "2023-12-29", "1.00", "JPY"),
    payment(90, None, "Long Phone", "2024-01-03", None, "ZERO"),
    payment(95, 106, "Long Phone", "2024-01-02", "2.50", "CHF"),
]

RESPONSES = with_row_numbers(
    (DAY(day), body)
    for day, body in [
        (
            "2023-12-29",
            '{"base":"USD","date":"2020-01-01","rates":{"EUR":0.8,"GBP":" 0.5"}}',
        ),
        ("2023-12-29", '{"base":"USD","rates":{"EUR":0.9,"JPY":1.25e2}}'),
        (
            "2024-01-02",
            '{"rates":{"EUR":2,"EUR":4,"CHF":1,"CHF":"n/a","eur ":-2},"base":"USD"}',
        ),
        (
            "2024-01-03",
            '{"base":"USD","rates":{"ZERO":0,"ELEVENCHARS":1,"A":null,"B":true}}',
        ),
        (
            "2024-01-03",
            '{"base":"USD","rates":{"C":"NaN","D":"1e999","E":[1],"F":{"x":1}}}',
        ),
        ("2024-01-04", '{"base":"ELEVENCHARS","rates":{"EUR":1}}'),
        ("2024-01-04", '{"base":"","rates":{"EUR":1}}'),
        ("2024-01-04", '{"base":840,"rates":{"EUR":1}}'),
        ("2024-01-04", '{"base":"USD","rates":[1]}'),
        ("2024-01-04", '[{"base":"USD","rates":{"EUR":1}}]'),
        ("2024-01-04", '{"base":"USD","rates":{"EUR":1}'),
        ("2024-01-04", '{"base":"USD","rates":{"EUR":1}} and more'),
        ("2024-01-04", "{'base':'USD','rates':{'EUR':1}}"),
        ("2024-01-04", ""),
        ("2024-01-04", None),
    ]
)

ADDRESS = "1 Elm St, Town, QA 00001"
RETAIL = with_row_numbers(
    [
        ("a.csv", "1", "Cable", "1", "2.50", "03/10/24 02:30", ADDRESS),
        (
            "a.csv",
            "1",
            'Screen, 24"',
            " +2 ",
            " 1e2 ",
            "02/29/24 23:59",
            "2 Oak St,Town ,  QB",
        ),
        ("a.csv", "2", "Cable", "-1", "3", "02/29/23 10:00", "no commas"),
        ("a.csv", None, None, None, None, None, None),
        ("a.csv", "Order ID", "Product", "Quantity", "Price", "Order Date", "Address"),
        (".a.csv", "1", "Hidden", "1", "1", "01/01/23 00:00", None),
        ("b.csv", "1", "Cable", "1.0", "NaN", "1/2/23 03:04", "a, b"),
        ("b.csv", "2", "cable", "2147483648", "$3", "12/31/99 24:00", "a,,"),
        (
            "b.csv",
            "2",
            None,
            "3",
            "1d",
            "12/31/99 00:00",
            "Unit 4, 1 Elm St, Town, QA 00001",
        ),
        ("b.csv", None, "Cable", "4", ".5", None, ADDRESS),
        ("b.csv", "", "", "", "", "", ""),
        ("b.csv", "", "", "\t1", "1e999", "03/10/24 02:30\n", ""),
        *[
            ("c.csv", order, item, "1", "5", None, None)
            for order in "345"
            for item in "ZXYX"
        ],
    ]
)

TITLES = with_row_numbers(
    (
        (record,)
        for record in [
            "SHOW_ID,type,title,director,cast,country,added,release_year,rating,duration,in,text",
            title(
                " s1 ",
                name="Twin",
                director="ann lee",
                cast="Bo, ANN LEE,,bo",
                genre="Drama",
            ),
            title(
                "s2",
                name="Twin",
                director="Cy,Ann Lee",
                cast="cy,\tDi",
                added="2021-2-3",
            ),
            title(
                "s3",
                "TV Show",
                cast="Di,Éva",
                duration="about 7 Seasons",
                country="B, a",
            ),
            title(
                "s3", "TV Show", 'A "b"\nc', cast="Eva", duration="007", year=" +2001 "
            ),
            title(
                "s4",
                "TV Show",
                cast="Solo",
                duration="7",
                added="2022-01-01",
                year="2020",
            ),
            title(
                "S4",
                "movie",
                duration="90 min",
                added="2021-02-30",
                country="A",
                genre="x,X",
            ),
            title("s5", duration="99999999999 min", added="May 5, 2020", year="2000")
            + ",extra",
            title(
                "",
                cast="Far,Away",
                duration="1h 30",
                year="1991",
                country="b",
                genre="drama",
            ),
            title("s6", cast="Lost", year="2147483648"),
            title("s1", cast="Lost", year="1995.0"),
            'short,"a,b",c',
            "show_id,again",
            " ",
            "",
            None,
        ]
    ),
    start=5,
)

PAYMENT_LINE_PREFIX = "         1 Sun Mar 10 02:30:00 2024   100042 4000 PZ00001 "
TOLL_LINES = [
    (
        1,
        DAY("2024-03-10"),
        "vehicle",
        1,
        "1,Sun Mar 10 02:30:00 2024,100042, van,2,KC200",
    ),
    (1, DAY("2024-03-09"), "plaza", 1, "1\tt\t100042\tvan\t2\t4000\tPZ,1\tsurplus"),
    (1, DAY("2024-03-10"), "payment", 1, PAYMENT_LINE_PREFIX + "TAG KC200 surplus"),
    (1, DAY("2024-03-10"), "vehicle", 2, '2,"a,b",car'),
    (1, DAY("2024-03-10"), "plaza", 2, "3"),
    (1, DAY("2024-03-10"), "payment", 2, PAYMENT_LINE_PREFIX + "    KC200"),
    (1, DAY("2024-03-10"), "vehicle", 3, ""),
    (1, DAY("2024-03-10"), "plaza", 3, None),
    (1, DAY("2024-03-10"), "payment", 4, PAYMENT_LINE_PREFIX + "T"),
    (2, DAY("2024-03-10"), "vehicle", 1, " 1 ,,,"),
    (2, DAY("2024-03-01"), "notes", 1, "not one of the three files"),
    (3, DAY("2024-03-01"), "notes", 1, "nor is this"),
]

MESSAGES = with_row_numbers(
    (NOON, text)
    for text in [
        "Sun Mar 10 01:30:00 2024,7,car,4000",
        "Sun Mar 10 02:00:00 2024,7,car,4001",
        "mon MAR  10  02:00:00  2024,007,car,4001",
        "Sun Mar 10 02:30:01 2024,7,Car,4001",
        "Sun Mar 10 11:50:00 2024,8,,4000",
        "Sun Mar 10 11:49:59 2024,8,,4000",
        "Thu Feb 29 23:59:59 2024,999999999999999999, van,0",
        "Fri Mar  1 00:29:59 2024,999999999999999999, van,1",
        "Wed Dec 31 23:40:00 1969,9,car,1",
        "Thu Jan 01 00:20:00 1970,9,car,1",
        "Wed Feb 29 10:00:00 2023,7,car,4000",
        "Sun Mar 10 24:00:00 2024,7,car,4000",
        "Sun Mar 10 10:00:60 2024,x,car,4000",
        "Sun Mar 10 10:00:00 0000,7,car,4000",
        " Sun Mar 10 10:00:00 2024,7,car,4000",
        "Day Mar 10 10:00:00 2024,7,car,4000",
        "Sun Mar 10 10:00:00 2024,1000000000000000000,car,4000",
        "Sun Mar 10 10:00:00 2024,7,car,4000\n",
        "Sun Mar 10 10:00:00 2024,٧,car,4000",
        "Sun Mar 10 10:00:00 2024,7,car,4000,",
        "," * 5000,
        "",
        None,
    ]
)

FILES = {
    "people/a.csv": (
        'name,height,weight\r\n"Ash, ""Al""",65.78,112.99\r\n\r\n,tall,\r\n"Two\nlines",-1,1e2\r\n'
        " Bo & co ,70,0"
    ),
    "people/b.json": (
        '{"name":" Bo & co ","height":70,"weight":0}\n\n{"name":"cut\n[1]\n{}\r\n'
        '{"name":"","height":"65.78","weight":true,"extra":1}\n'
    ),
    "people/c.xml": (
        '<?xml version="1.0"?>\n<data>\n<person><name> Bo &amp; co </name><height>\n70\n</height>'
        "<weight>0</weight></person>\n<person><name></name><weight>inf</weight></person></data>"
    ),
    "people/header_only.csv": "name,height,weight\n",
    "people/empty.csv": "",
    "people/null.json": None,
    "people/d.csv.bak": "name,height,weight\nOld,1,1\n",
    "people/transformed_data.csv": ",name,height,weight\n0,Stale,1.5,50\n",
    "crm/a.csv": (
        "header\r\n1,CA-TE-X1,Old,5,M ,2020-01-01,\r\n"
        "2, CA-TE-X1 ,New,x,R ,2021-01-01,2019-01-01\r\n"
        "3,,Keyless,1,M,2020-01-01,\r\n4,ZZ,Short,,,2020-1-1,\r\n5,too,few\r\n"
    ),
    "crm/b.csv": "header\n9,CA-TE-X1,Undated,5,M,,\n7,BO-OA-Y,A,+1,S,,\n8,BO-OA-Y,B,2,m,,\n",
    "erp/a.csv": "header\nCA_TE,Camp,Tents,Yes\nCA_TE,Later,Tents,No\n,None,None,No\nBO_OA,x\n",
    "erp/b.csv": "header\nCA_TE,Other file,Tents,No\n BO_OA ,Boat,,No\n",
    "suppliers/a.csv": (
        "header\r\n1,acme,First,1\r\n\r\n2,ACME,Second,2\r\n3,Quiet Co,,\r\n"
        f"4,Long Phone,x,{'5' * 26}\r\n5,{'n' * 50},{'é' * 50},{'5' * 25}\r\n6,{'n' * 51},x,1\r\n"
        '+7,Signed,x,1\r\n8,"Quoted, Ltd",x,1\r\n \r\n'
    ),
    "suppliers/b.csv": "1,Only a header,x,1",
    "suppliers/null.csv": None,
    "rates/a.csv": (
        "header\nEUR,USD,1.1,2023-01-01\nEUR,USD,1.2,2024-01-01\nEUR,GBP,1.3,2024-01-01\n"
        "EUR,USD,9,\nJPY,USD,0,2024-02-30\nGBP,USD,pending,2024-01-01\nCHF,USD,1\nCHF ,USD,2,\n"
    ),
}


def deaths(location, day, continent, population, cases, death_count):
    return (
        location,
        day and DAY(day),
        "deaths",
        continent,
        population,
        cases,
        cases,
        death_count,
        death_count,
    )


def vaccination_row(location, day, count):
    row = {
        "location_name": location,
        "report_date": day and DAY(day),
        "sheet": "vaccinations",
    }
    return {**row, "new_vaccinations": count}


EPIDEMIC = [
    deaths("Upper STATES", "2021-01-01", "North", 1000.0, 0.0, "9"),
    deaths("Upper STATES", "2021-01-02", "North", 1000.0, 50.0, " +10 "),
    deaths("Upper STATES", "2021-01-02", "North", 0.0, 40.0, "n/a"),
    deaths("Upper STATES", "2021-01-02", None, 1000.0, 40.0, "99"),
    deaths("Upper STATES", "2021-01-04", "North", None, None, "1.0"),
    deaths("Estates", None, "North", -5.0, -3.0, "-1"),
    deaths(None, "2021-01-01", "South", 10.0, 1.0, None),
    deaths("North", "2021-01-01", None, 2000.0, 7.0, "99999999999999999999"),
    vaccination_row("Upper STATES", "2021-01-01", "n/a"),
    vaccination_row("Upper STATES", "2021-01-02", "5"),
    vaccination_row("Upper STATES", "2021-01-02", "-1"),
    vaccination_row("Upper STATES", "2021-01-03", "100"),
    vaccination_row("Upper STATES", "2021-01-04", None),
    vaccination_row("Estates", None, "1"),
    vaccination_row(None, "2021-01-01", "1"),
    vaccination_row("North", "2021-01-01", "30"),
]

EMPLOYEES = [
    (-1, "Ava", "Oak", 41, "Female", DAY("1985-01-01"), "Clerk", None, 6),
    (0, "Ava", "Oak", 60, "Female", DAY("1985-01-02"), "Clerk", 45_000, 6),
    (1, "ava", "Elm", 59, "Female", None, "Clerk", 45_001, None),
    (3, " Bo", "Fir", 40, "Male", DAY("1990-01-01"), "Clerk", 70_000, 1),
    (4, "Ål", "Yew", 50, "Male", DAY("1990-01-01"), None, 70_000, 1),
    (5, "Cy", "Ash", 51, "male", None, None, 44_999, 6),
    (7, "Di", "Box", None, None, DAY("1940-01-01"), None, 60_000, 2),
    (8, "Al", "Bay", 30, "Male", None, "Cook", 50_000, 2),
    (9, "Ed", "Gum", 31, "Male", None, "Cook", None, 2),
    (2**63 - 1, "Flo", "Ivy", 70, None, None, None, 2**31 - 1, 6),
]

TABLES = {
    "fact_sales": SALES,
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "financial_transactions": TRANSACTIONS,
    "rate_responses": RESPONSES,
    "retail_lines": RETAIL,
    "title_records": TITLES,
    "toll_lines": TOLL_LINES,
    "toll_messages": MESSAGES,
    "landing_files": [
        (path, path.partition("/")[0], text) for path, text in FILES.items()
    ],
    "epidemic_days": EPIDEMIC,
    "employees": EMPLOYEES,
}
