"""Exact money arithmetic: prices rounded half-up to cents, totals in decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def cents_decimal(price: Column) -> Column:
    """A double price rounded half-up to cents as decimal(18,2).

    NULL, NaN, infinite or out-of-range prices give NULL instead of raising.
    """
    return F.when(~F.isnan(price), price).try_cast(MONEY)


def money_double(amount: Column) -> Column:
    """A decimal amount back to a double for output."""
    return amount.cast("double")


def round_money(price: Column) -> Column:
    """Round a double to cents, half-up, returning a double."""
    return money_double(cents_decimal(price))


def items_total(items: Column) -> Column:
    """Sum of qty times cent-rounded unit_price over an item array, as decimal.

    0 for an empty array; NULL when the array is NULL or any element, its
    qty or its unit_price is NULL or NaN. No shuffle: a per-row array fold.
    """
    zero = F.lit(0).cast(TOTAL)

    def add(acc: Column, item: Column) -> Column:
        line = item.getField("qty").cast(TOTAL) * cents_decimal(item.getField("unit_price"))
        return (acc + line).cast(TOTAL)

    return F.aggregate(items, zero, add)
