"""Interestingness measures for association rules, computed from basket counts."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def confidence_lower_bound(hits: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval for the z-score ``z``."""
    margin = z * F.sqrt(hits * (1 - hits / trials) + z * z / 4)
    return (hits + z * z / 2 - margin) / (trials + z * z)


def min_hits_for_lower_bound(threshold: float, z: float) -> int:
    """Return the minimum hits needed for the confidence lower bound to reach ``threshold``.

    A rule with fewer hits cannot exceed the threshold, even at 100% confidence.
    """
    return max(math.ceil(threshold * z * z / max(1 - threshold, 1e-9) - 1e-6), 1)


@dataclass(frozen=True, eq=False)
class Contingency:
    """Contingency table for an association rule.

    ``baskets`` is the total count. ``premise``, ``conclusion`` and ``hits`` count the baskets
    containing the premise, the conclusion and both, respectively.

    Counts are multiplied in floating point because the products can overflow 64-bit integers.
    """

    hits: Column
    premise: Column
    conclusion: Column
    baskets: Column

    @classmethod
    def of_pairs(cls, basket_count: int) -> "Contingency":
        """Build the table from the count columns produced by the pair operators."""
        names = ("hits", "premise_buyers", "conclusion_buyers")
        return cls(
            *(F.col(name).cast("double") for name in names), F.lit(float(basket_count))
        )

    def support(self) -> Column:
        """Return the fraction of baskets containing both the premise and the conclusion."""
        return self.hits / self.baskets

    def expected(self) -> Column:
        """Return the expected number of hits under independence."""
        return self.premise * self.conclusion / self.baskets

    def lift(self) -> Column:
        """Return the ratio of observed to expected hits."""
        return self.hits * self.baskets / (self.premise * self.conclusion)

    def leverage(self) -> Column:
        """Return observed minus expected hits, as a fraction of all baskets."""
        excess = self.hits * self.baskets - self.premise * self.conclusion
        return excess / (self.baskets * self.baskets)

    def conviction(self) -> Column:
        """Return the ratio of expected to observed rule failures, or null at 100% confidence."""
        return F.try_divide(
            1 - self.conclusion / self.baskets, 1 - self.hits / self.premise
        )

    def g_score(self) -> Column:
        """Return the G-test (log-likelihood ratio) statistic for independence.

        Under independence it is approximately chi-squared with one degree of freedom.
        """
        no_premise = self.baskets - self.premise
        no_conclusion = self.baskets - self.conclusion
        cells = [
            (self.hits, self.premise, self.conclusion),
            (self.premise - self.hits, self.premise, no_conclusion),
            (self.conclusion - self.hits, no_premise, self.conclusion),
            (no_premise - self.conclusion + self.hits, no_premise, no_conclusion),
        ]
        return 2 * sum(
            F.when(
                obs > 0, obs * F.ln(obs / (row_total * col_total / self.baskets))
            ).otherwise(0.0)
            for obs, row_total, col_total in cells
        )
