"""Support and confidence thresholds for association rule mining."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """Minimum support and confidence, with the predicates shared by all rule miners.

    A *seed* is a product with more than ``min_support`` sale lines. A k-itemset is retained when
    its extension count (baskets containing it times its number of retained (k-1)-subsets) is at
    least ``min_support``. Its rules are accepted when their confidence exceeds ``min_confidence``.
    """

    min_support: int = 1
    min_confidence: float = 0.4

    def __post_init__(self) -> None:
        if self.min_support < 0:
            raise ValueError(
                f"min_support must not be negative, got {self.min_support}"
            )
        if not 0 <= self.min_confidence <= 1:
            raise ValueError(
                f"min_confidence must lie in 0..1, got {self.min_confidence}"
            )

    def is_seed(self, line_count: Column) -> Column:
        """Return whether a product has enough sale lines to seed the itemset search."""
        return line_count > self.min_support

    def is_kept(self, ext_count: Column) -> Column:
        """Return whether an itemset's extension count is positive and meets ``min_support``."""
        return ext_count >= max(self.min_support, 1)

    def is_confident(self, joint_count: Column, antecedent_count: Column) -> Column:
        """Return whether confidence exceeds the minimum; false if ``antecedent_count`` is zero."""
        return F.coalesce(
            F.try_divide(joint_count, antecedent_count) > self.min_confidence,
            F.lit(False),
        )

    def hits_needed(self, antecedent_count: Column) -> Column:
        """Return the minimum co-occurrence count needed to exceed ``min_confidence``."""
        lower_bound = F.floor(antecedent_count * float(self.min_confidence))
        return F.when(
            self.is_confident(lower_bound, antecedent_count), lower_bound
        ).otherwise(lower_bound + 1)

    def pair_ext_count(
        self, joint_count: Column, line_count_a: Column, line_count_b: Column
    ) -> Column:
        """Return a pair's extension count: its co-occurrence count times its number of seeds."""
        return joint_count * (
            self.is_seed(line_count_a).cast("int")
            + self.is_seed(line_count_b).cast("int")
        )

    def pair_holds(
        self,
        joint_count: Column,
        antecedent_count: Column,
        line_count_a: Column,
        line_count_b: Column,
    ) -> Column:
        """Return whether the rule a -> b passes both the support and confidence thresholds."""
        meets_support = self.is_kept(
            self.pair_ext_count(joint_count, line_count_a, line_count_b)
        )
        return meets_support & self.is_confident(joint_count, antecedent_count)


DEFAULT_THRESHOLDS = Thresholds()
