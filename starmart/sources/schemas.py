"""Schemas of all tables that the warehouse reads.

The order system enforces no keys or constraints: any value may be null, any key or row may be
duplicated, and any foreign key may be orphaned.
"""

_ORDER_COLUMNS = (
    "order_number bigint, order_date date, required_date date, shipped_date date, status string,"
    " comments string, customer_number bigint"
)

SOURCE_SCHEMAS = {
    "raw_orderdetails": (
        "order_number bigint, product_code string, quantity_ordered bigint, price_each double,"
        " order_line_number bigint"
    ),
    "raw_orders": _ORDER_COLUMNS,
    "raw_payments": "customer_number bigint, check_number string, payment_date date, amount double",
    "raw_customers": (
        "customer_number bigint, customer_name string, contact_last_name string,"
        " contact_first_name string, phone string, address_line1 string, address_line2 string,"
        " city string, state string, postal_code string, country string,"
        " sales_rep_employee_number double, credit_limit double"
    ),
    "raw_products": (
        "product_code string, product_name string, product_line string, product_scale string,"
        " product_vendor string, product_description string, quantity_in_stock bigint,"
        " buy_price double, msrp double"
    ),
    "raw_employees": (
        "employee_number bigint, last_name string, first_name string, extension string,"
        " email string, office_code string, reports_to double, job_title string"
    ),
    "raw_offices": (
        "office_code string, city string, phone string, address_line1 string, address_line2 string,"
        " state string, country string, postal_code string, territory string"
    ),
    "raw_productlines": (
        "product_line string, text_description string, html_description string, image string"
    ),
}

FEED_SCHEMAS = {
    "prior_orders": _ORDER_COLUMNS,
    "order_updates": f"update_id bigint, captured_at timestamp_ntz, {_ORDER_COLUMNS}",
    "payment_file_lines": "file_name string, line_number bigint, line_text string",
    "city_locations": "city string, country string, latitude double, longitude double",
    "pages": "page_id bigint, url string, html string",
}

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# The logical primary key of each table. Uniqueness is not enforced.
INTENDED_KEYS = {
    "raw_orderdetails": ("order_number", "order_line_number"),
    "raw_orders": ("order_number",),
    "raw_payments": ("customer_number", "check_number"),
    "raw_customers": ("customer_number",),
    "raw_products": ("product_code",),
    "raw_employees": ("employee_number",),
    "raw_offices": ("office_code",),
    "raw_productlines": ("product_line",),
}

# Employee numbers that the order system stores as doubles because they are nullable.
FLOAT_TYPED_KEYS = {
    "raw_customers": ("sales_rep_employee_number",),
    "raw_employees": ("reports_to",),
}

# Sort keys for an order's change records. Arrival order (update_id) only breaks ties.
CHANGE_ORDER_ASC = ("captured_at", "update_id")
CHANGE_ORDER_DESC = ("captured_at desc", "update_id desc")

ORDER_STATUSES = ("Shipped", "Open", "On Hold", "Back-Ordered", "Cancelled", "Returned")
