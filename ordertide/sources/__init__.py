"""Sources: tables, CSV dimensions, message logs (Kafka or files) and bronze views."""

from ordertide.sources.tables import read_table, table_path
from ordertide.sources.dimensions import (
    products_from_text,
    customers_from_text,
    read_products_csv,
    read_customers_csv,
    product_csv_scan,
    customer_csv_scan,
    parse_price,
)

__all__ = [
    "read_table",
    "table_path",
    "products_from_text",
    "customers_from_text",
    "read_products_csv",
    "read_customers_csv",
    "product_csv_scan",
    "customer_csv_scan",
    "parse_price",
]
