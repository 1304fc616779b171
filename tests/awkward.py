"""A small extract in which nearly every row is an edge case.

All names, addresses and malformed file lines are synthetic test data.
"""

from datetime import date, datetime

from tests.support import jan, write_rows

LARGE_INT = 2**40
MAX_BIGINT = 2**63 - 1
SPECIAL_CHARS_TEXT = ' a|b "c" `d` \\ e,f\r\ng\th \N{SNOWMAN}\N{GRINNING FACE} '


def _office(code, city="Alba", country="Norland"):
    return code, city, "555", SPECIAL_CHARS_TEXT, "", None, country, "007", "North"


def _employee(number, office, manager):
    return number, "Last", SPECIAL_CHARS_TEXT, "x1", None, office, manager, "Rep"


def _customer(
    number, sales_rep, credit_limit, name="Shop", city="Alba", country="Norland"
):
    return (
        number,
        name,
        "NULL",
        "\\N",
        " ",
        "\t",
        SPECIAL_CHARS_TEXT,
        city,
        "",
        "00420",
        country,
        sales_rep,
        credit_limit,
    )


def _product(code, product_line, buy_price, name="Tram"):
    return (
        code,
        name,
        product_line,
        "1:24",
        "Vendor",
        SPECIAL_CHARS_TEXT,
        -3,
        buy_price,
        20.0,
    )


def _update(update_id, captured_at, order_number, status, customer=1):
    return (
        update_id,
        captured_at,
        order_number,
        jan(9),
        jan(20),
        None,
        status,
        SPECIAL_CHARS_TEXT,
        customer,
    )


_UNCHANGED_ORDERS = [
    (100, date(2023, 12, 29), jan(5), jan(2), "Shipped", None, 1),
    (101, jan(1), jan(3), jan(4), "Shipped", "", 2),
    (101, jan(1), jan(3), jan(4), "Shipped", "", 2),
    (102, jan(2), None, jan(1), "Cancelled", "   ", 1),
    (103, jan(2), jan(9), jan(2), "Ship|ped", "\t", 404),
    (103, None, jan(9), None, "TEST", SPECIAL_CHARS_TEXT, 3),
    (107, None, None, jan(3), None, None, 1),
    (None, jan(3), jan(4), jan(4), "", None, None),
    (MAX_BIGINT, jan(3), date(2099, 12, 31), None, "Shipped", None, LARGE_INT),
    (MAX_BIGINT, jan(3), date(2099, 12, 31), None, "Open", None, LARGE_INT),
]

_FILES = {
    "good.txt": [
        "1|CK-1|2024-01-02|7",
        "1|CK-1|2024-01-02|7",
        "`-2`|`a|b`|``|-7.50",
        "|||",
        f'{MAX_BIGINT}| "x\\|2024-02-29|1.5e+16',
    ],
    "shapes.txt": [
        "1|a|2024-01-02|7",
        "",
        "1|a|2024-01-02",
        "1|a|2024-01-02|7|",
        "1|`a||7",
    ],
    "backticks.txt": ["1|a`b`||7", "1|`a``b`||7", "1| `a`||7"],
    "numbers.txt": [
        "200417.0|a||",
        " 1|a||",
        "+1|a||",
        f"{MAX_BIGINT + 1}|a||",
        "x|a|y|z",
    ],
    "digits.txt": ["\N{ARABIC-INDIC DIGIT THREE}|a||", "1|a||7\n"],
    "dates.txt": [
        "1|a|2023-02-29|7",
        "1|a|2024-1-2|7",
        "1|a|2024-01-02 |x",
        "1|a|0000-01-01|7",
    ],
    "amounts.txt": ["1|a||.5", "1|a||5.", "1|a||NaN", "1|a||1,5", "1|a||7d"],
}

_URLS = [
    "https://shop.example:8080/a/b/?utm_source=mail&page=2#top",
    "android-app://app.example/http://other.example/x",
    "shop.example",
    "http://shop.example?page=&source=a/b?c",
    "http://shop.example?page=1page=2",
    "",
    None,
]

TABLES = {
    "raw_offices": [
        _office("7"),
        _office("7", "Edge West", "Isles"),
        _office("07", "Nowhere"),
        _office("A|B"),
        _office(""),
        _office(None),
    ],
    "raw_employees": [
        _employee(10, "07", None),
        _employee(11, "7", 10.0),
        _employee(12, "A B", 11.0),
        _employee(12, "", 10.0),
        _employee(13, None, 14.0),
        _employee(14, "07", 13.0),
        _employee(15, "07", 15.0),
        _employee(LARGE_INT, "closed", 999.0),
        _employee(None, "7", 10.0),
    ],
    "raw_customers": [
        _customer(1, 11.0, 100.005, city="Edge East", country="Isles"),
        _customer(2, 12.0, None, name=SPECIAL_CHARS_TEXT),
        _customer(2, 13.0, -5.0, name=""),
        _customer(3, 999.0, 0.0, name=None, city=None),
        _customer(4, None, 1.5e16, name="#1\rtoys"),
        _customer(LARGE_INT, float(LARGE_INT), 1e7),
        _customer(None, 10.0, 1e-5),
    ],
    "raw_productlines": [
        ("Trams", "old", None, None),
        ("Trams", SPECIAL_CHARS_TEXT, None, None),
        ("4x4 Off-Roaders", "", None, None),
        ("Unused", None, None, None),
        (None, "nameless", None, None),
    ],
    "raw_products": [
        _product("P1", "Trams", 4.0, name="1950 Tram - No. 7"),
        _product(
            "P2", "trams", 0.0, name="\N{LATIN CAPITAL LETTER E WITH ACUTE}lan\tI"
        ),
        _product("P2", "4x4 Off-Roaders", None, name="!!!"),
        _product("P3", None, 30.0, name=None),
        _product("P4", "Never Sold's", 1.0, name=SPECIAL_CHARS_TEXT),
        _product("", "Trams", 1.0),
        _product(None, "Trams", 1.0),
    ],
    "raw_orders": [
        *_UNCHANGED_ORDERS,
        (108, jan(3), jan(8), jan(5), "Returned", "changed too long ago", 1),
        (109, jan(4), jan(8), jan(11), "Shipped", None, 1),
        (111, jan(7), jan(9), jan(10), "On Hold", None, None),
        (112, jan(8), jan(9), jan(9), "Shipped", None, 3),
        (113, jan(10), jan(20), None, "Back-Ordered", None, 2),
        (114, jan(1), jan(20), None, "Open", "entered late", 4),
    ],
    "prior_orders": [
        *_UNCHANGED_ORDERS,
        (108, jan(3), jan(8), None, "Open", None, 1),
        (109, jan(4), jan(8), None, "Open", None, 1),
        (110, jan(5), jan(8), None, "Open", "deleted since", 5),
        (111, jan(7), jan(9), None, "Open", None, None),
        (112, jan(8), jan(9), None, "Open", None, 3),
    ],
    "raw_orderdetails": [
        (100, "P1", 2, 10.0, 1),
        (100, "P1", 2, 10.0, 1),
        (100, "P2", 3, 1.005, 4),
        (100, "p1", -1, -2.675, None),
        (101, "P3", None, 210.0, 1),
        (101, None, 0, None, 2),
        (101, "", 20_000, 19.99, 3),
        *(
            (number, "P1", 5, 9.99, 1)
            for number in (102, 103, *range(107, 115), MAX_BIGINT)
        ),
        (555, "P2", 1, 20.0, 1),
        (None, "P1", 1, 0.0, None),
        (None, "P1 ", 1, 0.0, None),
    ],
    "raw_payments": [
        (1, "10", jan(2), 25.005),
        (1, "2", jan(10), 1.0),
        (1, "2", jan(11), 1000.0),
        (2, "CASH", date(2023, 12, 29), -4.0),
        (2, "CASH", date(2023, 12, 29), -4.0),
        (3, "", date(1970, 1, 1), 49.95),
        (LARGE_INT, "", None, 3.0),
        (404, SPECIAL_CHARS_TEXT, jan(3), 3.0),
        (None, None, jan(4), None),
    ],
    "order_updates": [
        _update(1, datetime(2025, 1, 31, 2, 30, 0, 123456), 101, "Open"),
        _update(2, datetime(2025, 3, 9, 2, 30), 101, "Shipped", customer=None),
        _update(2, datetime(2025, 3, 9, 2, 30), 101, "Shipped", customer=None),
        _update(3, datetime(2025, 2, 1), 101, "On Hold"),
        _update(4, datetime(2025, 3, 2), 900, "Open", customer=2),
        _update(5, datetime(2025, 3, 2), 900, None, customer=2),
        _update(6, datetime(2025, 4, 1), None, "Cancelled", customer=3),
        _update(7, datetime(2025, 2, 2), None, "Open", customer=4),
        _update(8, datetime(2025, 2, 3), -LARGE_INT, "Open"),
        _update(9, datetime(2025, 2, 4), 101, "On Hold"),
    ],
    "payment_file_lines": [
        (name, number, text)
        for name, lines in _FILES.items()
        for number, text in enumerate(lines, start=1)
    ],
    "city_locations": [
        ("Alba", "Norland", 48.0, 2.0),
        ("Alba", "Norland", None, 2.0),
        ("Alba", "Isles", -48.0, -178.0),
        ("Edge East", "Isles", -17.0, 179.5),
        ("Edge West", "Isles", -17.0, -179.5),
        (None, "Norland", 0.0, 0.0),
    ],
    "pages": [(page_id, url, None) for page_id, url in enumerate(_URLS)],
}


def write_extract(folder):
    """Write all tables to ``folder`` as Parquet and return its path."""
    for table, rows in TABLES.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)
