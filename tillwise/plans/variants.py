"""Jobs that mine rules using alternative basket and association definitions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.measures import Contingency
from tillwise.operators.baskets import Baskets
from tillwise.operators.codes import normalise_codes
from tillwise.operators.lines import purchases, sale_lines
from tillwise.operators.mining import mine_pair_rules
from tillwise.operators.returns import get_net_purchased_items
from tillwise.operators.rivals import find_substitute_pairs
from tillwise.plans.common import RULE_COLUMNS, read_baskets, read_carts, read_purchases
from tillwise.sources.shop import Source, read_shop
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize


def order_level_rules(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules for products bought together, using one basket per sale."""
    return mine_pair_rules(read_carts(spark, source), thresholds).select(*RULE_COLUMNS)


def category_rules(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine category-level rules from customer baskets and compute their lift."""
    baskets = Baskets.of(read_purchases(spark, source), product="category")
    lift = Contingency.of_pairs(baskets.count).lift()
    return mine_pair_rules(baskets, thresholds).select(
        *RULE_COLUMNS, lift.alias("lift")
    )


def net_of_returns_rules(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules from net purchases, excluding products that the customer returned in full."""
    net_baskets = Baskets(
        materialize(get_net_purchased_items(read_purchases(spark, source)))
    )
    return mine_pair_rules(net_baskets, thresholds).select(*RULE_COLUMNS)


def unified_code_rules(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules after normalizing product codes to their canonical spelling."""
    shop = read_shop(spark, source)
    lines = sale_lines(shop._replace(sale_details=normalise_codes(shop.sale_details)))
    return mine_pair_rules(Baskets.of(purchases(lines)), thresholds).select(
        *RULE_COLUMNS
    )


def rival_products(
    spark: SparkSession,
    source: Source,
    min_expected: float = 5.0,
    max_ratio: float = 0.5,
) -> DataFrame:
    """Find likely substitutes: products that co-occur far less than expected under independence."""
    return find_substitute_pairs(
        read_baskets(spark, source), min_expected, max_ratio
    ).selectExpr(
        "least(premise, conclusion) AS product_a",
        "greatest(premise, conclusion) AS product_b",
        "hits",
        "expected",
    )
