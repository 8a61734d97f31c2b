"""Greedy maximum coverage: select a few products that together cover many baskets."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.workspace import materialize

SHORTLIST_SIZE = 128


class Pick(NamedTuple):
    """A product and its marginal gain, the number of additional baskets it covers."""

    product_id: str
    gain: int

    def beats(self, other: "Pick") -> bool:
        """Return whether this pick outranks ``other``, by higher gain and then lower product ID."""
        return (-self.gain, self.product_id) < (-other.gain, other.product_id)


def greedy_cover(
    holdings: DataFrame, max_picks: int, shortlist_size: int = SHORTLIST_SIZE
) -> list[Pick]:
    """Select up to ``max_picks`` products, each covering the most baskets not yet covered.

    A product's marginal gain never increases. Picks are therefore made from a small aggregate of
    the top products as long as the best one outranks every product outside that shortlist. The
    holdings are rescanned only when it does not.
    """
    return list(
        islice(
            _iter_greedy_picks(holdings.select("basket", "product_id"), shortlist_size),
            max_picks,
        )
    )


def _iter_greedy_picks(uncovered: DataFrame, shortlist_size: int) -> Iterator[Pick]:
    while top_products := _top_products_by_gain(
        uncovered, F.count("*"), shortlist_size + 1
    ):
        shortlist, excluded = (
            top_products[:shortlist_size],
            top_products[shortlist_size:],
        )
        combinations = materialize(
            uncovered.where(
                F.col("product_id").isin([pick.product_id for pick in shortlist])
            )
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
            .groupBy("products")
            .count()
        )
        selected_ids, best = [], shortlist[:1]
        while best and all(best[0].beats(other) for other in excluded):
            yield best[0]
            selected_ids.append(best[0].product_id)
            remaining = combinations.where(
                ~F.arrays_overlap("products", F.lit(selected_ids))
            )
            exploded = remaining.select(
                F.explode("products").alias("product_id"), "count"
            )
            best = _top_products_by_gain(exploded, F.sum("count"), 1)
        covered = uncovered.where(F.col("product_id").isin(selected_ids)).select(
            "basket"
        )
        still_uncovered = uncovered.join(covered, "basket", "left_anti")
        uncovered = materialize(still_uncovered, releasing=[uncovered, combinations])


def _top_products_by_gain(df: DataFrame, gain: Column, limit: int) -> list[Pick]:
    gains = df.groupBy("product_id").agg(gain.alias("gain"))
    return [
        Pick(*row) for row in gains.orderBy(F.desc("gain"), "product_id").take(limit)
    ]
