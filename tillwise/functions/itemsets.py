"""Set operations on itemsets, represented as sorted arrays without duplicates or nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_itemset(items: Column | str) -> Column:
    """Deduplicate and sort an array so that equal sets match as grouping or join keys."""
    return F.sort_array(F.array_distinct(items))


def has_item(items: Column | str, item: Column) -> Column:
    """Check whether the itemset contains ``item``."""
    return F.array_contains(items, item)


def with_item(items: Column | str, item: Column | str) -> Column:
    """Return the itemset with ``item`` added."""
    return F.sort_array(F.array_union(items, F.array(item)))


def without_items(items: Column | str, excluded: Column | str) -> Column:
    """Return the elements of ``items`` that are not in ``excluded``."""
    return F.array_except(items, excluded)


def is_subset(itemset: Column | str, items: Column | str) -> Column:
    """Check whether ``itemset`` is a subset of ``items``."""
    return F.size(without_items(itemset, items)) == 0


def proper_subsets(items: Column | str) -> Column:
    """Return all proper subsets, including the empty set. Intended for small itemsets."""

    def extend_subsets(subsets: Column, item: Column) -> Column:
        return F.concat(
            subsets, F.transform(subsets, lambda s: F.concat(s, F.array(item)))
        )

    subsets = F.aggregate(items, F.array(F.slice(items, 1, 0)), extend_subsets)
    return F.filter(subsets, lambda s: F.size(s) < F.size(items))
