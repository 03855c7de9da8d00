"""Product and customer dimensions, bound to columns by header name.

The dimensions arrive as CSV text (or a table holding the CSV's text
columns). Columns are selected by name, never by position, so a reordered
file cannot silently swap fields; prices are converted only after a strict
numeric check.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "category", "price_min", "price_max"]
CUSTOMER_COLUMNS = ["customer_id", "country"]

# A decimal number with optional sign, fraction and exponent; NaN and
# Infinity are not prices.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def price_is_number(text: Column) -> Column:
    """True when the trimmed text is a decimal number."""
    return F.coalesce(_strip(text).rlike(_NUMBER), F.lit(False))


def parse_price(text: Column) -> Column:
    """Trimmed price text as a double; NULL when it is not a number."""
    return F.when(price_is_number(text), _strip(text).try_cast("double"))


def _require_columns(df: DataFrame, names: list[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {missing}")


def products_from_text(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Four product columns from text columns, both price bounds as doubles.

    With ``validate`` the job fails when the table has no rows or any price
    is NULL, empty or not a number; the check is one aggregation pass.
    """
    _require_columns(raw, PRODUCT_COLUMNS, "products")
    typed = raw.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("category").cast("string").alias("category"),
        parse_price(F.col("price_min")).alias("price_min"),
        parse_price(F.col("price_max")).alias("price_max"),
    )
    if validate:
        stats = raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(
                ~price_is_number(F.col("price_min")) | ~price_is_number(F.col("price_max"))
            ).alias("bad_prices"),
        ).first()
        if stats["rows"] == 0:
            raise ValueError("products: the table has no rows")
        if stats["bad_prices"]:
            raise ValueError(f"products: {stats['bad_prices']} row(s) with a price that is not a number")
    return typed


def customers_from_text(raw: DataFrame, validate: bool = True) -> DataFrame:
    """customer_id and country as stored; fails on an empty table when validating."""
    _require_columns(raw, CUSTOMER_COLUMNS, "customers")
    typed = raw.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("country").cast("string").alias("country"),
    )
    if validate and raw.limit(1).count() == 0:
        raise ValueError("customers: the table has no rows")
    return typed


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, every column as text.

    Fields in double quotes may hold commas, line breaks and doubled quotes.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a product CSV file with a header (fails if the path is missing)."""
    return products_from_text(read_csv_text(spark, path))


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer CSV file with a header (fails if the path is missing)."""
    return customers_from_text(read_csv_text(spark, path))


def product_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension of a data folder, read and validated by header name."""
    return products_from_text(read_table(spark, data_dir, "dim_products"))


def customer_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension of a data folder, read and validated by header name."""
    return customers_from_text(read_table(spark, data_dir, "dim_customers"))
