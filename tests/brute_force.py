"""Brute-force reference for association rule mining. Only practical for a few products."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations

PurchasesByCustomer = Mapping[int, Sequence[str]]


def line_counts(purchases: PurchasesByCustomer) -> Counter:
    """Count the purchases of each product."""
    return Counter(product for products in purchases.values() for product in products)


def support_counts(purchases: PurchasesByCustomer, max_len: int) -> Counter:
    """Count the baskets containing each sorted itemset of up to ``max_len`` products."""
    return Counter(
        itemset
        for products in purchases.values()
        for length in range(1, max_len + 1)
        for itemset in combinations(sorted(set(products)), length)
    )


def count_pair_hits(purchases: PurchasesByCustomer) -> dict[tuple[str, str], int]:
    """Return the basket count for each ordered pair of co-occurring products."""
    pairs = {
        itemset: hits
        for itemset, hits in support_counts(purchases, 2).items()
        if len(itemset) == 2
    }
    return pairs | {pair[::-1]: hits for pair, hits in pairs.items()}


def rules(
    purchases: PurchasesByCustomer,
    min_support: int = 1,
    min_confidence: float = 0.4,
    max_len: int = 2,
    top_seeds: int | None = None,
) -> list[tuple]:
    """Return sorted (antecedent, consequent, hits) tuples for rules that meet the thresholds."""
    sales = line_counts(purchases)
    support = support_counts(purchases, max_len)
    seed_products = sorted(sales, key=lambda product: (-sales[product], product))[
        :top_seeds
    ]

    def is_frequent(itemset: tuple) -> bool:
        if len(itemset) == 1:
            return itemset[0] in seed_products and sales[itemset[0]] > min_support
        n_parents = sum(map(is_frequent, combinations(itemset, len(itemset) - 1)))
        return n_parents > 0 and support[itemset] * n_parents >= min_support

    return sorted(
        (list(antecedent), *set(itemset).difference(antecedent), hits)
        for itemset, hits in support.items()
        if len(itemset) > 1 and is_frequent(itemset)
        for antecedent in combinations(itemset, len(itemset) - 1)
        if hits / support[antecedent] > min_confidence
    )
