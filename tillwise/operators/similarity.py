"""Jaccard similarity self-join that uses prefix filtering to avoid comparing all pairs.

Each set's members are sorted by ascending frequency. Two sets with enough overlap must share a
prefix member (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), so
only prefixes are joined and a very common item, such as a carrier bag, generates no candidates.
No qualifying pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import SLICE_SIZE
from tillwise.operators.ranking import number_rows
from tillwise.operators.shuffles import salted_join
from tillwise.workspace import materialize

_SIGNATURE_COLUMNS = [f"bits_{word}" for word in range(4)]

# Tolerance for the candidate filters, so that rounding errors cannot drop a pair at the threshold.
_EPSILON = 1e-9


def find_similar_sets(
    df: DataFrame, owner_col: str, member_col: str, min_size: int, min_similarity: float
) -> DataFrame:
    """Return pairs of owners ``a`` < ``b`` with similar sets, and their exact ``similarity``.

    Only sets with at least ``min_size`` members are compared. ``df`` must be unique on
    ``owner_col`` and ``member_col``.
    """
    members = df.select(
        F.col(owner_col).alias("owner"), F.col(member_col).alias("member")
    )
    ordered = _order_members_by_rarity(members, min_size)
    candidates = materialize(
        _generate_candidate_pairs(ordered, min_similarity - _EPSILON)
    )
    return (
        candidates.join(members.toDF("small", "member").hint("merge"), "small")
        .join(members.toDF("large", "member"), ["large", "member"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "least(small, large) AS a",
            "greatest(small, large) AS b",
            "shared / (sizes - shared) AS similarity",
        )
        .where(F.col("similarity") >= min_similarity)
    )


def _order_members_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Rank members rarest first, adding set ``size``, signature and ``remaining`` member count."""
    summaries = members.groupBy("owner").agg(
        F.count("*").alias("size"), *_signature_words()
    )
    owners = materialize(summaries.where(F.col("size") >= min_size))
    frequencies = materialize(
        members.groupBy("member").agg(F.count("*").alias("frequency"))
    )
    with_frequency = members.join(owners, "owner", "left_semi").join(
        frequencies, "member"
    )
    numbered = number_rows(with_frequency, ["owner", "frequency", "member"], "row")
    last_rows = (
        numbered.groupBy("owner")
        .agg(F.max("row").alias("last_row"))
        .join(owners, "owner")
    )
    return numbered.join(materialize(last_rows), "owner").selectExpr(
        "member",
        "owner",
        "size",
        "last_row - row + 1 AS remaining",
        *_SIGNATURE_COLUMNS,
    )


def _signature_words() -> list[Column]:
    """Build a bitmap of a set's hashed members. Each differing bit implies an unshared member."""
    bit_sql = f"int(pmod(xxhash64(member), {64 * len(_SIGNATURE_COLUMNS)}))"
    return [
        F.expr(
            f"bit_or(if({bit_sql} div 64 = {word}, shiftleft(1L, {bit_sql} % 64), 0L)) AS {name}"
        )
        for word, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _generate_candidate_pairs(ordered: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``small`` and ``large`` owners that pass the prefix, positional and bitmap filters."""
    overlap_ratio = min_similarity / (1 + min_similarity)
    prefixes = materialize(
        ordered.where(F.col("remaining") >= min_similarity * F.col("size"))
    )
    index_prefixes = prefixes.where(
        F.col("remaining") >= 2 * overlap_ratio * F.col("size")
    )
    num_salts = F.ceil(F.count("*") / SLICE_SIZE).alias("slices")
    salt_counts = materialize(index_prefixes.groupBy("member").agg(num_salts))

    def prepare_side(df: DataFrame, role: str) -> DataFrame:
        columns = (
            f"{name} AS {role}_{name}"
            for name in ("size", "remaining", *_SIGNATURE_COLUMNS)
        )
        return df.selectExpr("member", f"owner AS {role}", *columns).join(
            salt_counts, "member"
        )

    pairs = salted_join(
        prepare_side(prefixes, "large"),
        prepare_side(index_prefixes, "small"),
        "member",
        "small",
    )
    total_size = F.col("small_size") + F.col("large_size")
    min_overlap = overlap_ratio * total_size
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(small_{name} ^ large_{name})" for name in _SIGNATURE_COLUMNS
        )
    )
    return (
        pairs.where(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .where(F.least("small_remaining", "large_remaining") >= min_overlap)
        .where(hamming_distance <= total_size - 2 * min_overlap)
        .select("small", "large", total_size.alias("sizes"))
        .distinct()
    )
