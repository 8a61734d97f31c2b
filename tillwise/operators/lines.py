"""Transformations from the five source tables to sale lines, purchases and purchase facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.shop import Shop

# The lookup key for categories, and the category used for freight charges.
CATEGORY_LIST = "category_code"
DELIVERY = "DELIVERY"

LINE_COLUMNS = (
    "order_id",
    "customerid",
    "qty_ordered",
    "product_id",
    "category",
    "product_desc",
)
FACT_KEYS = ("customerid", "product_id", "category", "order_id")


def join_contacts(
    sales: DataFrame, contacts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``contact_id`` and the customer number to each sale. Contacts may share a number."""
    contacts = contacts.withColumnRenamed("id", "contact_id")
    return sales.join(contacts, F.col("customer_id") == F.col("contact_id"), how)


def join_sales(details: DataFrame, sales: DataFrame, how: str = "inner") -> DataFrame:
    """Join each line to its sale, adding ``sale_id`` and the sale's columns."""
    sales = sales.withColumnRenamed("id", "sale_id")
    return details.join(sales, F.col("sales_master_id") == F.col("sale_id"), how)


def join_inventory(
    details: DataFrame, inventory: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its stock record, adding ``stock_id`` and the inventory columns."""
    inventory = inventory.withColumnRenamed("id", "stock_id")
    return details.join(inventory, F.col("inventory_id") == F.col("stock_id"), how)


def join_category(
    stock: DataFrame, lookup: DataFrame, lookup_key: str = CATEGORY_LIST
) -> DataFrame:
    """Add the ``category`` name, or null if the code is unknown or has a different lookup key."""
    categories = lookup.where(F.col("lookup_key") == lookup_key).selectExpr(
        "id AS category_code_id", "lookup_value AS category"
    )
    return stock.join(categories, "category_code_id", "left")


def sale_lines(shop: Shop) -> DataFrame:
    """Return all lines with a matching sale, contact and stock record, without further filtering.

    Besides ``LINE_COLUMNS``, the result has ``sale_id``, ``stock_id`` and any extra source columns,
    such as ``sale_date`` and ``created_at``. Joining contacts to sales first saves a shuffle of the
    lines. No broadcast hints are used: Spark broadcasts where the size allows, and otherwise splits
    skewed partitions.
    """
    with_inventory = join_inventory(shop.sale_details, shop.inventory_master)
    sales = join_contacts(shop.sales_master, shop.contacts_master)
    joined = join_sales(join_category(with_inventory, shop.lookup_master), sales)
    join_keys = ("sales_master_id", "inventory_id", "customer_id", "category_code_id")
    return joined.drop(*join_keys, "contact_id").withColumnsRenamed(
        {
            "sale_number": "order_id",
            "quantity": "qty_ordered",
            "item_id": "product_id",
            "description_1": "product_desc",
        }
    )


def exclude_category(lines: DataFrame, category: str = DELIVERY) -> DataFrame:
    """Drop lines that exactly match ``category``. Lines with a null category are kept."""
    return lines.where(~F.col("category").eqNullSafe(category))


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer number."""
    return lines.where(F.col("customerid").isNotNull())


def drop_incomplete_rows(lines: DataFrame) -> DataFrame:
    """Select ``LINE_COLUMNS`` and drop rows with a null or NaN in any of them."""
    return lines.select(*LINE_COLUMNS).dropna()


def purchases(lines: DataFrame, excluded_category: str = DELIVERY) -> DataFrame:
    """Return the lines to mine: those with no null fact keys, outside the excluded category.

    Each has a ``line_count`` of 1 regardless of quantity, so purchases and facts are
    interchangeable as mining input.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS)
    valid_lines = exclude_category(lines, excluded_category).where(keys_not_null)
    return valid_lines.withColumn("line_count", F.lit(1).cast("long"))


def count_lines(purchased: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the ``line_count`` of purchases or facts by ``keys``."""
    return purchased.groupBy(*keys).agg(F.sum("line_count").alias("line_count"))


def facts(purchased: DataFrame) -> DataFrame:
    """Count lines per customer, product, category and order."""
    return count_lines(purchased, *FACT_KEYS)


def line_outcomes(shop: Shop, excluded_category: str = DELIVERY) -> DataFrame:
    """Label each ``sale_details`` row with an ``outcome``: 'mined' or the reason it is dropped."""
    with_inventory = join_inventory(shop.sale_details, shop.inventory_master, "left")
    sales = join_contacts(shop.sales_master, shop.contacts_master, "left")
    joined = join_sales(
        join_category(with_inventory, shop.lookup_master), sales, "left"
    )
    outcome = (
        F.when(F.isnull("sale_id"), "no_sale")
        .when(F.isnull("contact_id"), "no_contact")
        .when(F.isnull("stock_id"), "no_inventory")
        .when(F.isnull("category"), "no_category")
        .when(F.col("category") == excluded_category, "delivery")
        .when(F.isnull("customerid"), "null_customer")
        .when(F.isnull("item_id"), "null_product")
        .when(F.isnull("sale_number"), "null_order")
        .otherwise("mined")
    )
    return joined.select(*shop.sale_details.columns, outcome.alias("outcome"))
