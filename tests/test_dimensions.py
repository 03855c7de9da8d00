"""Dimension scans refuse input they cannot bind: no rows, or a price that is not a number."""

import pytest

from ordertide.plans import batch
from ordertide.sources.dimensions import customers_from_text, products_from_text, read_products_csv
from support import data_dir


def test_non_numeric_price_fails_the_scan(spark):
    with pytest.raises(ValueError, match="not a number"):
        batch.product_csv_scan(spark, data_dir("odd"))


def test_empty_tables_fail(spark):
    empty_products = spark.createDataFrame([], "product_id string, category string, price_min string, price_max string")
    empty_customers = spark.createDataFrame([], "customer_id string, country string")
    with pytest.raises(ValueError, match="no rows"):
        products_from_text(empty_products)
    with pytest.raises(ValueError, match="no rows"):
        customers_from_text(empty_customers)


def test_columns_bind_by_header_name(spark, tmp_path):
    path = tmp_path / "products.csv"
    # Made-up product rows with the columns in an unusual order and padded prices.
    path.write_text("price_max,category,product_id,price_min\n 9.5 ,toys,P1,1e0\n3,books,P2,2.25\n")
    rows = sorted(tuple(r) for r in read_products_csv(spark, str(path)).collect())
    assert rows == [("P1", "toys", 1.0, 9.5), ("P2", "books", 2.25, 3.0)]
