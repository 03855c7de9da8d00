"""Data-quality audits over whole order tables.

Each audit returns the violating rows (or counts) of a table instead of
raising on the first bad record, so a job can report every fault. Rules are
column expressions shared by the per-row listings and the summary counts.
Audits never change routing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import items_total, money_double
from ordertide.sources.dimensions import parse_price, price_is_number

QTY_MIN = 1
QTY_MAX = 3
TOTAL_TOLERANCE = 1e-6

ROW_RULES = ["missing_field", "no_items", "bad_item"]
ITEM_RULES = ["unknown_product", "qty_out_of_range", "price_out_of_range"]
CUSTOMER_RULES = ["unknown_customer", "country_mismatch"]
REPORT_RULES = ROW_RULES + ITEM_RULES + ["total_mismatch"] + CUSTOMER_RULES

KEY = ["topic", "partition", "offset"]


def _names(flags: list[tuple[str, Column]]) -> Column:
    tagged = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.filter(tagged, lambda x: x.isNotNull())


# ---- order totals ---------------------------------------------------------

def computed_total(items: Column | None = None) -> Column:
    """Exact item sum (cent-rounded prices) as a double."""
    return money_double(items_total(F.col("items") if items is None else items))


def order_total(bronze: DataFrame) -> DataFrame:
    """Every bronze row with its stated total beside the total recomputed from its items."""
    return bronze.select(
        *KEY,
        "order_id",
        F.col("total_amount").alias("stated_total"),
        computed_total().alias("computed_total"),
    )


def total_mismatch(stated: Column, computed: Column) -> Column:
    """True when the totals cannot be compared or differ by the tolerance or more."""
    not_finite = stated.isNull() | F.isnan(stated) | (F.abs(stated) == float("inf"))
    return not_finite | computed.isNull() | (F.abs(stated - computed) >= F.lit(TOTAL_TOLERANCE))


def audit_order_totals(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose stated total is missing, not finite, or off from the item sum."""
    totals = order_total(bronze)
    stated, computed = F.col("stated_total"), F.col("computed_total")
    return totals.filter(total_mismatch(stated, computed)).select(
        *KEY, "order_id", "stated_total", "computed_total", (stated - computed).alias("difference")
    )


# ---- required fields ------------------------------------------------------

def row_rule_flags() -> list[tuple[str, Column]]:
    """(rule, flag) for the order-level completeness rules, in reporting order."""
    required = ["order_id", "customer_id", "ts", "items", "total_amount", "country"]
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    items = F.col("items")
    bad_item = F.exists(
        items,
        lambda x: x.isNull()
        | x.getField("product_id").isNull()
        | x.getField("qty").isNull()
        | x.getField("unit_price").isNull()
        | x.getField("category").isNull(),
    )
    return [
        ("missing_field", missing),
        ("no_items", F.coalesce(F.size(items) == 0, F.lit(False)) & items.isNotNull()),
        ("bad_item", F.coalesce(bad_item, F.lit(False))),
    ]


def audit_required_fields(bronze: DataFrame, *extra: str) -> DataFrame:
    """Bronze rows that lack a required field, have no item, or hold an incomplete item."""
    listed = bronze.select(*KEY, "order_id", *extra, _names(row_rule_flags()).alias("violations"))
    return listed.filter(F.size("violations") > 0)


# ---- item bounds ----------------------------------------------------------

def product_ranges(products_text: DataFrame) -> DataFrame:
    """One row per product_id with the set of its distinct (price_min, price_max) ranges.

    Prices are read leniently: a bound that is not a number is NULL and its
    range admits no price. Copies of a product row add no range, so the set
    is bounded by the product's distinct ranges, not its row count.
    """
    return products_text.groupBy("product_id").agg(
        F.collect_set(
            F.struct(
                parse_price(F.col("price_min")).alias("lo"), parse_price(F.col("price_max")).alias("hi")
            )
        ).alias("ranges")
    )


def exploded_items(bronze: DataFrame, *extra: str) -> DataFrame:
    """One row per non-null element of a non-null items array, item_pos from 1."""
    exploded = bronze.select(*KEY, "order_id", *extra, F.posexplode("items").alias("_pos", "item"))
    return exploded.filter(F.col("item").isNotNull()).select(
        *KEY,
        "order_id",
        *extra,
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.qty").alias("qty"),
        F.col("item.unit_price").alias("unit_price"),
    )


def item_rule_flags(qty_min: int = QTY_MIN, qty_max: int = QTY_MAX) -> list[tuple[str, Column]]:
    """(rule, flag) for the item rules over exploded items joined to product ranges."""
    unknown = F.col("product_id").isNull() | F.col("ranges").isNull()
    qty = F.col("qty")
    price = F.col("unit_price")
    in_some_range = F.exists(
        F.col("ranges"), lambda r: (price >= r.getField("lo")) & (price <= r.getField("hi"))
    )
    price_bad = price.isNull() | F.isnan(price) | ~F.coalesce(in_some_range, F.lit(False))
    return [
        ("unknown_product", unknown),
        ("qty_out_of_range", qty.isNull() | (qty < qty_min) | (qty > qty_max)),
        ("price_out_of_range", ~unknown & price_bad),
    ]


def items_with_ranges(bronze: DataFrame, products_text: DataFrame, *extra: str) -> DataFrame:
    """Exploded items left-joined to their product's price ranges (one row per item)."""
    return exploded_items(bronze, *extra).join(product_ranges(products_text), "product_id", "left")


def audit_item_bounds(
    bronze: DataFrame, products_text: DataFrame, qty_min: int = QTY_MIN, qty_max: int = QTY_MAX
) -> DataFrame:
    """Bronze items with an unknown product, a quantity out of bounds, or a price out of range."""
    joined = items_with_ranges(bronze, products_text)
    listed = joined.select(
        *KEY, "order_id", "item_pos", "product_id", _names(item_rule_flags(qty_min, qty_max)).alias("violations")
    )
    return listed.filter(F.size("violations") > 0)


# ---- customer and country -------------------------------------------------

def customer_countries(customers: DataFrame) -> DataFrame:
    """One row per customer_id with the set of countries its rows carry."""
    return customers.groupBy("customer_id").agg(F.collect_set("country").alias("countries"))


def customer_rule_flags() -> list[tuple[str, Column]]:
    """(rule, flag) over bronze rows left-joined to customer_countries."""
    unknown = F.col("countries").isNull()
    matches = F.coalesce(F.array_contains(F.col("countries"), F.col("country")), F.lit(False))
    return [("unknown_customer", unknown), ("country_mismatch", ~unknown & ~matches)]


def audit_customer_country(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Bronze rows whose customer is unknown or whose country is not the customer's."""
    joined = bronze.select(*KEY, "order_id", "customer_id", "country").join(
        customer_countries(customers), "customer_id", "left"
    )
    flags = dict(customer_rule_flags())
    reason = F.when(flags["unknown_customer"], F.lit("unknown_customer")).when(
        flags["country_mismatch"], F.lit("country_mismatch")
    )
    return (
        joined.select(*KEY, "order_id", "customer_id", "country", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# ---- dimensions -----------------------------------------------------------

def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def _repeated_rows(df: DataFrame, key: str) -> Column:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))


def _rule_rows(agg: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    per_rule = F.array(
        *[F.struct(F.lit(rule).alias("rule"), value.cast("bigint").alias("violations")) for rule, value in rules]
    )
    return agg.select(F.lit(table).alias("table_name"), F.inline(per_rule))


def audit_dimensions(products_text: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per dimension table and rule with its violation count, clean rules included."""
    pmin, pmax = F.col("price_min"), F.col("price_max")
    missing = (
        _blank(F.col("product_id"))
        | _blank(F.col("category"))
        | _blank(pmin)
        | _blank(pmax)
        | ~price_is_number(pmin)
        | ~price_is_number(pmax)
    )
    inverted = F.coalesce(parse_price(pmin) > parse_price(pmax), F.lit(False))
    p = products_text.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing_field"),
        F.count_if(inverted).alias("inverted_range"),
    )
    c = customers.agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        _rule_rows(
            p,
            "dim_products",
            [
                ("empty_table", F.col("rows") == 0),
                ("missing_field", F.col("missing_field")),
                ("inverted_range", F.col("inverted_range")),
            ],
        ),
        _rule_rows(_repeated_rows(products_text, "product_id"), "dim_products", [("repeated_key", F.col("v"))]),
        _rule_rows(c, "dim_customers", [("empty_table", F.col("rows") == 0)]),
        _rule_rows(_repeated_rows(customers, "customer_id"), "dim_customers", [("repeated_key", F.col("v"))]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- summary --------------------------------------------------------------

def audit_counts(
    bronze: DataFrame,
    products_text: DataFrame,
    customers: DataFrame,
    by: list[str] | None = None,
    scope: Column | None = None,
    extra_rules: list[tuple[str, Column]] | None = None,
) -> DataFrame:
    """Violations per rule (rows, or items for the item rules), grouped by ``by``.

    One pass over ``bronze`` and one aggregation: each row is joined to its
    customer's countries, its items are exploded (a row without items keeps
    one entry) and joined to their product's ranges, and a single partial
    aggregation counts row rules on each row's first entry and item rules on
    every item. A hot key or date costs no more than a cold one, and an
    expensive input (parsed messages) is read once.

    Order rules count only rows where ``scope`` holds (all rows by default);
    ``extra_rules`` are (rule, flag) pairs counted over every row. Every
    group of ``by`` present in the input gets all rules, zeros included.
    Output: ``by`` columns, ``row_count`` (rows in scope), rule, violations.
    """
    by = list(by or [])
    extra_rules = list(extra_rules or [])
    row_flags = row_rule_flags() + [
        ("total_mismatch", total_mismatch(F.col("total_amount"), computed_total()))
    ] + customer_rule_flags()
    in_scope = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    rows = bronze.join(customer_countries(customers), "customer_id", "left").select(
        *by,
        in_scope.alias("_in_scope"),
        *[flag.alias(f"_row_{name}") for name, flag in row_flags],
        *[flag.alias(f"_extra_{name}") for name, flag in extra_rules],
        F.posexplode_outer("items").alias("_pos", "_item"),
    )
    entries = rows.select(
        *by,
        "_in_scope",
        *[f"_row_{name}" for name, _ in row_flags],
        *[f"_extra_{name}" for name, _ in extra_rules],
        F.coalesce(F.col("_pos") == 0, F.lit(True)).alias("_first"),
        F.col("_item").isNotNull().alias("_is_item"),
        F.col("_item.product_id").alias("product_id"),
        F.col("_item.qty").alias("qty"),
        F.col("_item.unit_price").alias("unit_price"),
    ).join(product_ranges(products_text), "product_id", "left")

    first_in_scope = F.col("_first") & F.col("_in_scope")
    counted = (
        [F.count_if(first_in_scope).alias("row_count")]
        + [F.count_if(first_in_scope & F.col(f"_row_{name}")).alias(name) for name, _ in row_flags]
        + [F.count_if(F.col("_in_scope") & F.col("_is_item") & flag).alias(name) for name, flag in item_rule_flags()]
        + [F.count_if(F.col("_first") & F.col(f"_extra_{name}")).alias(name) for name, _ in extra_rules]
    )
    counts = entries.groupBy(*by).agg(*counted) if by else entries.agg(*counted)
    rules = [name for name, _ in extra_rules] + [name for name, _ in row_flags[:3]] + ITEM_RULES + [
        name for name, _ in row_flags[3:]
    ]
    per_rule = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
            for r in rules
        ]
    )
    return counts.select(*by, F.col("row_count").cast("bigint").alias("row_count"), F.inline(per_rule))
