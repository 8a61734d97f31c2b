"""Find the items each customer purchased with a positive quantity net of returns.

Floating-point sums depend on row order, and decimals lack the precision to cover every quantity.
Each quantity is therefore parsed from its decimal string and split into nine-digit *limbs*. Limbs
are integers, so their sums are exact and order-independent at any magnitude.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 10**9

# A double prints at most 18 significant digits, which fit in three limbs at any alignment.
_LIMBS_SQL = """inline(transform(array(0, 1, 2), i -> struct(
    int(floor(exponent / 9)) + i AS limb,
    bigint(signum(finite)) * bigint(substring(digits, -9 * (i + 1), 9)) AS amount,
    if(i = 0, line_count, 0) AS lines)))"""

# Carries propagate from the lowest limb and leave no negative digit, so the last gives the sign.
_IS_POSITIVE_SQL = f"""aggregate(
    transform(sequence(lowest, highest), limb -> zeroifnull(amounts[limb])),
    struct(0L AS carry, false AS rest),
    (so_far, amount) -> struct(
        (so_far.carry + amount - pmod(so_far.carry + amount, {_BASE})) div {_BASE} AS carry,
        so_far.rest OR pmod(so_far.carry + amount, {_BASE}) > 0 AS rest),
    total -> total.carry > 0 OR total.carry = 0 AND total.rest)"""


def get_net_purchased_items(purchases: DataFrame) -> DataFrame:
    """Return each customer's items with a positive net ``qty_ordered``. Null and NaN count as 0."""
    quantity = F.nanvl(F.zeroifnull("qty_ordered"), F.lit(0.0))
    finite_quantity = F.when(F.abs(quantity) < float("inf"), quantity).otherwise(0.0)
    limb_totals = (
        purchases.withColumns(
            {"finite": finite_quantity, "infinite": quantity - finite_quantity}
        )
        .withColumn("printed", F.expr("split(string(abs(finite)), '[.E]')"))
        .withColumn(
            "exponent", F.expr("zeroifnull(int(get(printed, 2))) - length(printed[1])")
        )
        .withColumn("zeros", F.expr("repeat('0', pmod(exponent, 9))"))
        .withColumn(
            "digits", F.expr("concat(repeat('0', 27), printed[0], printed[1], zeros)")
        )
        .selectExpr("customerid AS basket", "product_id", "infinite", _LIMBS_SQL)
        .where("amount != 0 OR lines > 0")
        .groupBy("basket", "product_id", "limb")
        .agg(*(F.sum(name).alias(name) for name in ("amount", "lines", "infinite")))
    )
    item_totals = limb_totals.groupBy("basket", "product_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum("infinite").alias("infinite"),
        F.min("limb").alias("lowest"),
        F.max("limb").alias("highest"),
        F.map_from_entries(F.collect_list(F.struct("limb", "amount"))).alias("amounts"),
    )
    net_positive_items = item_totals.where(
        f"infinite > 0 OR infinite = 0 AND {_IS_POSITIVE_SQL}"
    )
    return net_positive_items.select("basket", "product_id", "line_count")
