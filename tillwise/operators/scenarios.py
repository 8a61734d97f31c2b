"""Mine rules for multiple subsets of the purchases in a single pass.

A *scenario* is a predicate on purchases, such as "booked before this Sunday" or "outside this
fold". Each holding has a bitmask of the scenarios it belongs to, and a pair is counted in the
scenarios common to both of its holdings.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.functions.vectors import array_of
from tillwise.operators.baskets import SLICE_SIZE, Baskets
from tillwise.operators.pairs import pairs_reaching
from tillwise.operators.shuffles import rebalance_for_join
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tillwise.workspace import materialize

MAX_SCENARIOS = 63


def mine_scenario_rules(
    purchases: DataFrame,
    mined: Sequence[Column],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    observed: Sequence[Column] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return product pairs with per-scenario metrics, covering every rule of a ``mined`` scenario.

    The ``scenarios`` array has a struct for each mined and then each ``observed`` scenario: the
    pair's ``hits``, the premise's ``buyers``, and the ``confidence``, which is null where the rule
    does not hold. The top-level ``hits`` and ``premise_buyers`` are computed over all purchases.
    """
    baskets = _build_scenario_baskets(purchases, [*mined, *observed], slice_size)
    outcomes = _compute_scenario_outcomes(
        baskets, len(mined), len(mined) + len(observed), thresholds
    )
    return outcomes.select(
        "premise", "conclusion", "hits", "premise_buyers", "scenarios"
    )


def count_scenario_rules(
    purchases: DataFrame,
    mined: Sequence[Column],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the rules of each ``scenario`` by their ``hits`` and ``buyers`` outside that scenario.

    The ``rules`` column is the number of rules a row represents. A premise that needs only one hit
    is assumed to form a rule with every eligible product in each of its baskets, so those products
    are counted without enumerating pairs. Pairs that co-occur more than once are enumerated, and
    rows with negative ``rules`` subtract them from the assumed count.
    """
    baskets = _build_scenario_baskets(purchases, mined, SLICE_SIZE)
    one_hit = F.lit(1)
    buyers = F.expr("premise_buyers_in[scenario]")
    line_counts = F.expr("premise_lines_in[scenario]"), F.expr(
        "conclusion_lines_in[scenario]"
    )
    enumerated_counts = (
        _compute_scenario_outcomes(
            baskets, len(mined), len(mined), thresholds, min_hits=2
        )
        .selectExpr("*", "posexplode(scenarios) AS (scenario, own)")
        .withColumn("assumed", thresholds.pair_holds(one_hit, buyers, *line_counts))
        .selectExpr(
            "scenario",
            "premise_buyers - own.buyers AS buyers",
            """stack(2, hits - own.hits, bigint(own.confidence IS NOT NULL),
                        0L, if(assumed, -own.hits, 0L)) AS (hits, rules)""",
        )
    )

    def build_holding_mask(predicate: Callable[[int], Column]) -> Column:
        return _to_bitmask([predicate(i) for i in range(len(mined))]).bitwiseAND(
            F.col("bits")
        )

    def explode_scenarios(df: DataFrame, mask_col: str) -> DataFrame:
        exploded = df.withColumn("scenario", F.explode(F.lit(list(range(len(mined))))))
        return exploded.where(f"getbit({mask_col}, scenario) = 1")

    seed_bits = build_holding_mask(lambda i: thresholds.is_seed(F.col("lines_in")[i]))
    rare_bits = build_holding_mask(
        lambda i: thresholds.is_confident(one_hit, F.col("buyers_in")[i])
    )
    holdings = materialize(
        baskets.holdings.select("basket", "product_id", "bits")
        .join(baskets.products, "product_id")
        .withColumns({"seed_bits": seed_bits, "rare_bits": rare_bits})
        .withColumn(
            "rare", F.expr("if(rare_bits = 0, NULL, struct(buyers, buyers_in))")
        )
        .select("basket", "bits", "seed_bits", "rare_bits", "rare")
    )
    is_seed = F.expr("int(getbit(seed_bits, scenario))")
    product_counts = (
        explode_scenarios(
            holdings.groupBy("basket", "bits", "seed_bits").count(), "bits"
        )
        .groupBy("basket", "scenario", is_seed.alias("other"))
        .agg(F.sum("count").alias("count"))
    )
    holdout_buyers = F.expr("rare.buyers - rare.buyers_in[scenario]")
    assumed_counts = (
        explode_scenarios(holdings.where("rare_bits != 0"), "rare_bits")
        .select(
            "basket",
            "scenario",
            is_seed.alias("is_seed"),
            holdout_buyers.alias("buyers"),
        )
        .join(rebalance_for_join(product_counts), ["basket", "scenario"])
        .where(thresholds.is_kept(F.col("is_seed") + F.col("other")))
        .selectExpr(
            "scenario", "buyers", "0L AS hits", "count - int(is_seed = other) AS rules"
        )
    )
    return enumerated_counts.unionByName(assumed_counts)


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    """Return a bitmask in which bit ``i`` is set if condition ``i`` is true."""
    return sum(
        F.when(condition, F.lit(1 << index).cast("long")).otherwise(0)
        for index, condition in enumerate(conditions)
    )


def _build_scenario_baskets(
    purchases: DataFrame, scenarios: Sequence[Column], slice_size: int
) -> Baskets:
    if not 0 < len(scenarios) <= MAX_SCENARIOS:
        raise ValueError(
            f"One pass mines 1 to {MAX_SCENARIOS} scenarios, got {len(scenarios)}"
        )
    per_scenario = partial(array_of, length=len(scenarios))
    return Baskets.of(
        purchases.withColumn("bits", _to_bitmask(scenarios)),
        details={
            "bits": F.bit_or("bits"),
            "lines_in": per_scenario("sum(line_count * getbit(bits, {i}))"),
        },
        totals={
            "buyers_in": per_scenario("sum(getbit(bits, {i}))"),
            "lines_in": per_scenario("sum(lines_in[{i}])"),
        },
        slice_size=slice_size,
    )


def _compute_scenario_outcomes(
    baskets: Baskets,
    mined: int,
    num_scenarios: int,
    thresholds: Thresholds,
    min_hits: int = 1,
) -> DataFrame:
    # The mined scenario with the fewest buyers gives a lower bound on the hits any rule requires.
    min_buyers = F.array_min(F.array_remove(F.slice("buyers_in", 1, mined), 0))
    required_hits = F.greatest(thresholds.hits_needed(min_buyers), F.lit(min_hits))
    hit_exprs = {
        f"hits_{i}": f"getbit({{a}}.bits & {{b}}.bits, {i})"
        for i in range(num_scenarios)
    }
    pair_counts = pairs_reaching(
        baskets, F.when(min_buyers > 0, required_hits), hit_exprs
    )

    def build_outcome(hits: Column, index: Column) -> Column:
        buyers = F.col("premise_buyers_in")[index]
        line_counts = (
            F.col("premise_lines_in")[index],
            F.col("conclusion_lines_in")[index],
        )
        confidence = F.when(
            thresholds.pair_holds(hits, buyers, *line_counts),
            F.try_divide(hits, buyers),
        )
        return F.struct(
            *alias_columns({"hits": hits, "buyers": buyers, "confidence": confidence})
        )

    return pair_counts.withColumn(
        "scenarios", F.transform(F.array(*hit_exprs), build_outcome)
    )
