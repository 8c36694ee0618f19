"""Schemas for the three staging tables and the audit log."""

from tallyhouse.layout import Layout

ORDERS = Layout.of(
    {
        "row_id": "bigint",
        "order_id": "varchar(14)",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "varchar(14)",
        "customer_id": "varchar(8)",
        "customer_name": "varchar(22)",
        "segment": "varchar(11)",
        "country": "varchar(13)",
        "city": "varchar(17)",
        "state": "varchar(20)",
        "postal_code": "decimal(20,4)",
        "region": "varchar(7)",
        "product_id": "varchar(15)",
        "category": "varchar(15)",
        "subcategory": "varchar(11)",
        "product_name": "varchar(127)",
        "sales": "decimal(20,4)",
        "quantity": "decimal(20,4)",
        "discount": "decimal(20,4)",
        "profit": "decimal(20,4)",
        "persone": "string",
        "returned": "string",
    },
    optional=("postal_code", "persone", "returned"),
)

# An Orders sheet normally omits the regional manager and the return flag.
ORDER_SHEET = ORDERS.without("persone", "returned")

PEOPLE = Layout.of({"person": "varchar(17)", "region": "varchar(7)"})

RETURNS = Layout.of({"returned": "varchar(3)", "order_id": "varchar(14)"})

STAGING_LAYOUTS = {"orders": ORDERS, "people": PEOPLE, "returns": RETURNS}
STAGING_KEYS = {"orders": "row_id", "people": "person", "returns": "order_id"}

JOB_LOG = Layout.of(
    {
        "job_id": "bigint",
        "command": "string",
        "rows_count": "bigint",
        "errore": "string",
        "etl_status": "string",
    },
    optional=("command", "rows_count", "errore", "etl_status"),
)
