"""Format and parse rule text for publishing and reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PREMISE_SEPARATOR = ", "


def product_text(product: Column) -> Column:
    """Cast a product key of any type to a string."""
    return product.cast("string")


def product_label(product: Column, description: Column) -> Column:
    """Return ``code:description``, or just the code when the description is null."""
    return F.concat_ws(":", product_text(product), description)


def format_premise(premise: Column) -> Column:
    """Format a premise itemset in its published form: ``A, B``."""
    return F.array_join(premise.cast("array<string>"), PREMISE_SEPARATOR)


def parse_premise(premise_text: Column | str) -> Column:
    """Parse a published premise into an itemset. Items are not trimmed and may be empty."""
    return F.sort_array(F.array_distinct(F.split(premise_text, PREMISE_SEPARATOR)))


def rule_line(premise: Column, conclusion: Column) -> Column:
    """Format a rule in the compact form ``[A, B],C``."""
    return F.concat(
        F.lit("["), format_premise(premise), F.lit("],"), product_text(conclusion)
    )


def format_rule(number: Column, premise: Column, conclusion: Column) -> Column:
    """Format a rule as a numbered sentence."""
    template = "Rule #%s: If a person buys %s, they will also buy %s"
    return F.format_string(
        template, number, format_premise(premise), product_text(conclusion)
    )


def format_confidence(confidence: Column) -> Column:
    """Format confidence as a two-decimal percentage, rounding half to even (17/32 is 53.12%)."""
    return F.format_string("- Confidence: %.2f%%", F.bround(confidence * 100, 2))
