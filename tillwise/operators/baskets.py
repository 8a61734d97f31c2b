"""Baskets stored as one row per basket and product, so that no basket has to fit in one task."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import as_column, alias_columns
from tillwise.workspace import materialize, run_concurrently

# Maximum products per basket that a task pairs at once, which yields about 2,000 pairs.
SLICE_SIZE = 64


def aggregate_holdings(
    purchases: DataFrame,
    basket: Column | str = "customerid",
    product: Column | str = "product_id",
    details: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``line_count`` and any extra ``details`` by ``basket`` and ``product_id``."""
    keys = as_column(basket).alias("basket"), as_column(product).alias("product_id")
    aggs = {"line_count": F.sum("line_count"), **(details or {})}
    return purchases.groupBy(*keys).agg(*alias_columns(aggs))


def basket_sizes(holdings: DataFrame) -> DataFrame:
    """Count the distinct products in each basket as ``basket_size``."""
    return holdings.groupBy("basket").agg(F.count("*").alias("basket_size"))


def popularity(
    holdings: DataFrame, totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate ``line_count``, ``buyers`` and any extra ``totals`` by product."""
    aggs = {"line_count": F.sum("line_count"), "buyers": F.count("*"), **(totals or {})}
    return holdings.groupBy("product_id").agg(*alias_columns(aggs))


def product_lists(holdings: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Collect each basket into a sorted ``products`` array. Intended for display, not mining."""
    products = F.sort_array(F.collect_list("product_id")).alias("products")
    return holdings.groupBy("basket").agg(products, *alias_columns(totals))


class Baskets:
    """Materialized holdings and the cached aggregates shared by the mining algorithms.

    A basket with more than ``slice_size`` products is a *bulk* basket, such as a trade account. It
    is counted in full, but processed in slices of about that size. ``totals`` adds aggregates over
    the holdings to ``products``.
    """

    def __init__(
        self,
        holdings: DataFrame,
        totals: Mapping[str, Column] | None = None,
        slice_size: int = SLICE_SIZE,
    ) -> None:
        self.holdings = holdings
        self.slice_size = slice_size
        self._totals = totals or {}

    @classmethod
    def of(
        cls,
        purchases: DataFrame,
        basket: Column | str = "customerid",
        product: Column | str = "product_id",
        details: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        slice_size: int = SLICE_SIZE,
    ) -> "Baskets":
        """Build baskets from purchases or facts. By default a basket is a customer's history."""
        holdings = aggregate_holdings(purchases, basket, product, details)
        return cls(materialize(holdings), totals, slice_size)

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.holdings.select("basket").distinct().count()

    @cached_property
    def bulk(self) -> DataFrame:
        """The bulk baskets, each with its ``basket_size`` and number of ``slices``."""
        oversized = basket_sizes(self.holdings).where(
            F.col("basket_size") > self.slice_size
        )
        num_slices = F.ceil(F.col("basket_size") / self.slice_size)
        bulk_baskets = materialize(oversized.withColumn("slices", num_slices))
        # limit(0) marks the relation as empty, so the optimizer prunes all bulk-basket branches.
        return bulk_baskets.limit(0) if bulk_baskets.isEmpty() else bulk_baskets

    @cached_property
    def products(self) -> DataFrame:
        """Each product's ``line_count``, ``buyers`` and extra aggregates."""
        return materialize(popularity(self.holdings, self._totals))

    def summarize(self) -> None:
        """Precompute ``bulk`` and ``products`` concurrently for algorithms that need both."""
        run_concurrently(
            self.holdings.sparkSession, lambda: self.bulk, lambda: self.products
        )
