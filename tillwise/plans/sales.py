"""Views of the sales data: lines, facts, baskets and best sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import lines
from tillwise.operators.baskets import (
    basket_sizes,
    aggregate_holdings,
    popularity,
    product_lists,
)
from tillwise.operators.mining import get_best_sellers
from tillwise.operators.ranking import top_n_rows, with_running_total
from tillwise.plans.common import read_purchases
from tillwise.sources.shop import Source, read_shop
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def sale_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Join the five sales tables into unfiltered, six-column sale lines."""
    return lines.sale_lines(read_shop(spark, source)).select(*lines.LINE_COLUMNS)


def complete_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return sale lines, excluding delivery charges and rows with any missing value."""
    return lines.exclude_category(
        lines.drop_incomplete_rows(sale_extract(spark, source))
    )


def purchase_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count purchases per customer, product, category and order, ignoring quantity."""
    return lines.facts(read_purchases(spark, source))


def first_facts(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Preview the first purchase facts in key order."""
    return top_n_rows(purchase_facts(spark, source), lines.FACT_KEYS, count)


def customer_product_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines per customer and product, including lines without a category or an order."""
    product_lines = lines.exclude_category(lines.sale_lines(read_shop(spark, source)))
    valid_lines = lines.filter_known_customers(product_lines).where(
        "product_id IS NOT NULL"
    )
    return valid_lines.groupBy("customerid", "product_id").agg(
        F.count("*").alias("line_count")
    )


def customer_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct products in each customer's full purchase history."""
    holdings = aggregate_holdings(read_purchases(spark, source))
    baskets = product_lists(holdings, {"basket_size": F.count("*")})
    return baskets.withColumnRenamed("basket", "customerid")


def customer_basket_lookup(
    spark: SparkSession, source: Source, customer: str | int | None = None
) -> DataFrame:
    """Look up a customer's products, defaulting to the customer with the most purchases."""
    purchases_df = read_purchases(spark, source)
    if customer is None:
        line_counts = lines.count_lines(purchases_df, "customerid")
        top_customer = line_counts.orderBy(F.desc("line_count"), "customerid").first()
        customer = top_customer.customerid if top_customer else None
    customer_purchases = purchases_df.where(F.col("customerid") == F.lit(customer))
    return customer_purchases.select("customerid", "product_id").distinct()


def product_popularity(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count purchases and buyers per product, and flag the seed items for mining."""
    products = popularity(aggregate_holdings(read_purchases(spark, source)))
    return products.withColumn("is_seed", thresholds.is_seed(F.col("line_count")))


def top_products(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """List the best sellers by purchase count."""
    return get_best_sellers(
        lines.count_lines(read_purchases(spark, source), "product_id"), count
    )


def basket_size_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the basket size distribution and the share of pairs from each size or larger."""
    histogram = (
        basket_sizes(aggregate_holdings(read_purchases(spark, source)))
        .groupBy("basket_size")
        .agg(F.count("*").alias("baskets"))
        .withColumn(
            "pairs", F.expr("baskets * (basket_size * (basket_size - 1) div 2)")
        )
    )
    running_totals = with_running_total(
        histogram, [F.desc("basket_size")], "pairs", "pairs_from"
    )
    pair_share = F.try_divide("pairs_from", running_totals.agg(F.sum("pairs")).scalar())
    return running_totals.select(
        *histogram.columns, pair_share.alias("pair_share_from")
    )
