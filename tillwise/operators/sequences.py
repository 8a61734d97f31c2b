"""Sequential pattern mining: follow-up pairs and longer purchase sequences.

A short history is collected into an array, and its sequences are enumerated in a task of bounded
size. A long history is never collected. It is probed with joins, which distribute it across tasks.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import MICROS_PER_DAY
from tillwise.operators.baskets import SLICE_SIZE, Baskets, aggregate_holdings
from tillwise.operators.listed_histories import (
    DISTINCT_CODES_EXPR,
    extended,
    filter_codes,
    split_last_code,
    filter_to_extensions,
    encode_histories,
    with_products,
)
from tillwise.operators.pairs import (
    POPULAR_BUYERS,
    pairs_reaching,
    rarity_sort_key,
    shared_baskets,
)
from tillwise.operators.projections import once, assign_rarity_codes
from tillwise.operators.rare_sequences import mine_rare_sequences
from tillwise.operators.shuffles import broadcast_if_small, repartition_by_load
from tillwise.workspace import map_concurrently, materialize

# Time index levels as (window width, cell width) in microseconds: all time bucketed by day,
# a day by minute, and a minute by microsecond.
_TIME_BUCKET_LEVELS = (
    (2**63 - 1, MICROS_PER_DAY),
    (MICROS_PER_DAY, 60_000_000),
    (60_000_000, 1),
)

_PAIR_COLUMNS = ("premise", "conclusion", "premise_buyers", "conclusion_buyers")

# A short history has at most slice_size products, and at most this many times slice_size purchases.
_PURCHASES_PER_PRODUCT = 4


class PurchaseHistories:
    """Timestamped purchases per customer. Timestamps are microseconds since the epoch."""

    def __init__(self, purchases: DataFrame, slice_size: int = SLICE_SIZE) -> None:
        timestamped = purchases.where("sale_date IS NOT NULL").selectExpr(
            "customerid AS basket",
            "product_id",
            "line_count",
            "unix_micros(sale_date) AS bought_at",
        )
        self._purchases = materialize(timestamped)
        self._slice_size = slice_size
        length = F.greatest(F.count("*"), F.sum("line_count") / _PURCHASES_PER_PRODUCT)

        def find_long_baskets(df: DataFrame) -> DataFrame:
            lengths = df.groupBy("basket").agg(length.alias("length"))
            return broadcast_if_small(
                materialize(lengths.where(F.col("length") > slice_size))
            )

        # Prefilter by purchase count: only a history with many purchases can have many products.
        candidates = self._purchases.join(
            find_long_baskets(self._purchases), "basket", "left_semi"
        )
        long_baskets = find_long_baskets(aggregate_holdings(candidates, "basket"))
        self._short = self._purchases.join(long_baskets, "basket", "left_anti")
        self.long = LongHistories(
            materialize(self._purchases.join(long_baskets, "basket", "left_semi"))
        )

    @cached_property
    def baskets(self) -> Baskets:
        """One basket per customer, ignoring purchase time."""
        return Baskets.of(self._purchases, "basket", slice_size=self._slice_size)

    def pivots(self, min_customers: int) -> DataFrame:
        """Return products that may reach ``min_customers``, with ``purchases`` and a ``code``.

        ``needed`` is the minimum support in short histories for a sequence containing the product,
        assuming all of the product's long histories support it. It is null for a *common* product,
        which has too many purchases for one task or too many long histories for such a bound.
        """
        products = self._purchases.groupBy("product_id").agg(
            F.count("*").alias("purchases")
        )
        min_short_support = min_customers - F.zeroifnull("long_buyers")
        is_rare = (F.col("purchases") <= POPULAR_BUYERS) & (
            2 * min_short_support >= min_customers
        )
        classified = (
            products.where(F.col("purchases") >= min_customers)
            .join(self.long.buyers(), "product_id", "left")
            .select(
                "product_id",
                "purchases",
                F.when(is_rare, min_short_support).alias("needed"),
            )
        )
        return assign_rarity_codes(
            classified, [F.isnull("needed"), "purchases", "product_id"]
        )

    def coded(self, codes: DataFrame) -> "CodedHistories":
        """Filter the histories to the products from ``pivots`` and encode each as its code."""
        purchase_count = self._purchases.count()
        short = materialize(encode_histories(self._short, codes, purchase_count))
        return CodedHistories(
            codes, short, self.long.coded(codes), purchase_count, self._slice_size
        )

    def companions(self, min_hits: Column, among: Column | None = None) -> DataFrame:
        """Return the pairs bought by at least ``min_hits`` customers, in any order."""
        return pairs_reaching(self.baskets, min_hits, among=among).select(
            *_PAIR_COLUMNS
        )

    def follow_ups(self, min_hits: Column, among: Column | None = None) -> DataFrame:
        """Return pairs where ``min_hits`` or more customers bought the premise, then the conclusion.

        ``min_hits`` is an expression over the premise's ``buyers``. ``hits`` counts those
        customers, and ``gap_days`` sums the days between their two purchases.
        """
        pairs = materialize(self.companions(min_hits, among))
        short = self.short_steps(pairs).selectExpr(
            "products[0] AS premise", "products[1] AS conclusion", "after", "bought_at"
        )
        long = self.long.next_purchase(materialize(self.long.followers(pairs)))
        gap_days = (F.col("bought_at") - F.col("after")) / MICROS_PER_DAY
        totals = (
            short.union(long.select(*short.columns))
            .groupBy("premise", "conclusion")
            .agg(F.count("*").alias("hits"), F.sum(gap_days).alias("gap_days"))
        )
        pair_counts = pairs.join(totals.hint("merge"), ["premise", "conclusion"])
        pair_counts = pair_counts.withColumn("buyers", F.col("premise_buyers"))
        return pair_counts.where(F.col("hits") >= min_hits).drop("buyers")

    def short_steps(self, pairs: DataFrame) -> DataFrame:
        """Return one row per ordering of each pair and short history containing that sequence.

        ``after`` is the first purchase time of ``products[0]``, and ``bought_at`` is the next
        purchase time of ``products[1]``. ``tail`` has later purchases of products paired with both.
        """
        # Store each pair under its rarer product to keep best sellers' adjacency lists small.
        sort_keys = rarity_sort_key("premise"), rarity_sort_key("conclusion")
        oriented = pairs.select(
            F.least(*sort_keys).alias("rare"), F.greatest(*sort_keys).alias("common")
        )
        edges = oriented.selectExpr(
            "stack(2, rare.product_id, common.product_id, common.product_id, NULL)"
            " AS (product_id, partner)"
        )
        partners = edges.groupBy("product_id").agg(
            F.collect_set("partner").alias("partners")
        )
        with_partners = self._short.join(materialize(partners), "product_id")
        pruned_sql = "struct(a.product_id, array_intersect(a.partners, held.product_id) AS partners)"
        is_adjacent_sql = "array_contains(a.partners, b.product_id) OR array_contains(b.partners, a.product_id)"
        neighbors_sql = (
            f"transform(held, a -> filter(held, b -> {is_adjacent_sql}).product_id)"
        )
        histories = (
            repartition_by_load(with_partners, 4 * self._purchases.count(), "basket")
            .groupBy("basket")
            .agg(
                F.sort_array(F.collect_set(F.struct("bought_at", "product_id"))).alias(
                    "tail"
                ),
                F.array_distinct(
                    F.collect_list(F.struct("product_id", "partners"))
                ).alias("held"),
            )
            .withColumn("held", _evaluate_once(f"transform(held, a -> {pruned_sql})"))
            .select(
                "tail",
                _evaluate_once(
                    f"map_from_arrays(held.product_id, {neighbors_sql})"
                ).alias("near"),
            )
            .withColumn("products", F.array())
        )
        for _ in range(2):
            histories = _extend_sequences(histories).withColumn(
                "linked", _evaluate_once("near[latest]")
            )
            pruned_tail = F.expr(
                "filter(tail, later -> array_contains(linked, later.product_id))"
            )
            histories = histories.withColumn("tail", pruned_tail)
        return histories.select("products", "after", "bought_at", "tail")


class LongHistories:
    """Materialized purchase histories that may each be too long for a single task."""

    def __init__(self, purchases: DataFrame) -> None:
        self._purchases = purchases
        time_bounds = F.min("bought_at").alias("first_at"), F.max("bought_at").alias(
            "last_at"
        )
        self._holdings = materialize(
            purchases.groupBy("basket", "product_id").agg(*time_bounds)
        )

    def coded(self, codes: DataFrame) -> "LongHistories":
        """Replace each ``product_id`` with its ``code``, dropping products that have none."""
        matched = self._purchases.join(codes, "product_id")
        encoded = matched.selectExpr("basket", "code AS product_id", "bought_at")
        return LongHistories(materialize(encoded))

    def holdings(self) -> DataFrame:
        """Return the distinct combinations of ``basket`` and ``product_id``."""
        return self._holdings.select("basket", "product_id")

    def buyers(self) -> DataFrame:
        """Count the long histories that contain each product, as ``long_buyers``."""
        return self._holdings.groupBy("product_id").agg(
            F.count("*").alias("long_buyers")
        )

    def followers(self, pairs: DataFrame) -> DataFrame:
        """Return one ``next_purchase`` probe row per pair and customer who bought it in order."""
        matches = shared_baskets(pairs, self._holdings).where("a.first_at < b.last_at")
        return matches.withColumn("after", F.col("a.first_at")).drop("a")

    def next_purchase(self, probes: DataFrame) -> DataFrame:
        """Add ``bought_at``, the first purchase of the holding ``b`` that is later than ``after``.

        Probes must be distinct rows with a ``basket``, each known to have such a purchase. Most
        resolve to the holding's first purchase. The rest look up one window per level of the
        time index, so a long history is neither sorted in one task nor fully scanned.
        """
        resolved = probes.where("b.first_at > after").withColumn(
            "bought_at", F.col("b.first_at")
        )
        windows = F.array(
            *(F.expr(f"after div {width}L") for width, _ in _TIME_BUCKET_LEVELS)
        )
        index_matches = (
            probes.where("b.first_at <= after")
            .select("*", "b.product_id", F.posexplode(windows).alias("rung", "window"))
            .join(self._time_index, ["basket", "product_id", "rung", "window"])
            .where("bought_at > after")
            .groupBy(*probes.columns)
            .agg(F.min("bought_at").alias("bought_at"))
        )
        return resolved.unionByName(index_matches)

    @cached_property
    def _time_index(self) -> DataFrame:
        """The earliest repeat purchase per holding, index level and cell."""
        repeat_holdings = self._holdings.where("first_at < last_at")
        purchases = self._purchases.join(repeat_holdings, ["basket", "product_id"])
        cells_sql = ", ".join(
            f"{level}, bought_at div {window_width}L, bought_at div {cell_width}L"
            for level, (window_width, cell_width) in enumerate(_TIME_BUCKET_LEVELS)
        )
        bucketed = purchases.where("bought_at > first_at").selectExpr(
            "*",
            f"stack({len(_TIME_BUCKET_LEVELS)}, {cells_sql}) AS (rung, window, cell)",
        )
        grouped = bucketed.groupBy("basket", "product_id", "rung", "window", "cell")
        return materialize(
            grouped.agg(F.min("bought_at").alias("bought_at")).drop("cell")
        )


class CodedHistories:
    """Materialized histories of product codes. Codes above ``last_rare`` are common products."""

    def __init__(
        self,
        codes: DataFrame,
        short: DataFrame,
        long: LongHistories,
        load: int,
        slice_size: int,
    ) -> None:
        self._codes = codes
        self._short = short
        self._load = load
        self._slice_size = slice_size
        self.long = long
        self.last_rare = codes.where("needed IS NOT NULL").count()
        self._common = materialize(filter_codes(short, f"code > {self.last_rare}"))

    def short_sequences(self, max_len: int) -> DataFrame:
        """Return candidate sequences containing a rare product, with short-history support."""
        return mine_rare_sequences(self._short, self._codes, max_len, self._load)

    def common_starts(self) -> DataFrame:
        """Start a ``path`` at each common product of a short history; ``tail`` has later ones."""
        return extended(self._common.selectExpr("slice(tail, 1, 0) AS path", "tail"))

    def common_pairs(self, min_customers: int) -> DataFrame:
        """Return each ``path`` of two common products whose support may reach ``min_customers``."""
        short = self._common.selectExpr(
            "basket", f"explode({DISTINCT_CODES_EXPR}) AS product_id"
        )
        long = self.long.holdings().where(F.col("product_id") > self.last_rare)
        holdings = materialize(short.union(long).withColumn("line_count", F.lit(1)))
        baskets = Baskets(holdings, slice_size=self._slice_size)
        min_hits = F.lit(min_customers)
        pairs = pairs_reaching(baskets, min_hits, among=F.col("buyers") >= min_hits)
        self_pairs = baskets.products.selectExpr(
            "array(product_id, product_id) AS path"
        )
        return self_pairs.union(pairs.selectExpr("array(premise, conclusion)"))


def with_mean_gap_days(follow_ups: DataFrame) -> DataFrame:
    """Add ``mean_gap_days``, from the first premise purchase to the next conclusion purchase."""
    return follow_ups.withColumn("mean_gap_days", F.expr("gap_days / hits")).drop(
        "gap_days"
    )


def mine_frequent_sequences(
    histories: PurchaseHistories, min_customers: int, max_len: int
) -> DataFrame:
    """Return frequent sequences of 2 to ``max_len`` ``products``, with their ``support``.

    Purchase times within a sequence are strictly increasing. Sequences with a rare product are
    counted in short histories first, and long histories are probed only for those that may be
    frequent. Sequences of common products are grown level-wise from each customer's earliest
    completion. The next product must frequently follow every product in the sequence, so a long
    history is checked only for follow-ups of the rarest one.
    """
    codes = histories.pivots(min_customers)
    encoded = histories.coded(codes)
    spark = codes.sparkSession
    rare_candidates = materialize(encoded.short_sequences(max(max_len, 2)))
    rarest = F.array_min("path")
    is_common = rarest > encoded.last_rare

    def get_rare_candidates(length: int) -> DataFrame:
        return rare_candidates.where(F.size("path") == length)

    def find_frequent(short: DataFrame, long: DataFrame, length: int) -> DataFrame:
        occurrences = extended(short).select("path").union(long.select("path"))
        counts = get_rare_candidates(length).union(occurrences.selectExpr("path", "1L"))
        totals = counts.groupBy("path").agg(F.sum("support").alias("support"))
        return materialize(totals.where(F.col("support") >= min_customers))

    # Codes are ordered by rarity, so they can substitute for the buyer counts.
    pairs = encoded.common_pairs(min_customers).union(
        get_rare_candidates(2).select("path")
    )
    pairs = pairs.withColumns(
        {name: F.col("path")[i % 2] for i, name in enumerate(_PAIR_COLUMNS)}
    )
    long_pairs = materialize(
        encoded.long.followers(pairs).select("basket", "path", "after", "b")
    )
    short_paths = encoded.common_starts()
    long_paths = long_pairs
    to_release = []
    all_frequent = frequent = find_frequent(short_paths, long_pairs, 2)

    extensions = materialize(
        long_pairs.join(frequent, "path", "left_semi").drop("after")
    )
    all_extensions, common_extensions = (
        df.selectExpr("basket", "path[0] AS rarest", "path[1] AS next", "b").hint(
            "merge"
        )
        for df in (extensions, extensions.where(is_common))
    )
    for length in range(3, max_len + 1):
        if frequent.isEmpty():
            break
        pruned = [
            filter_to_extensions(short_paths, frequent.where(is_common)),
            long_paths.join(frequent, "path", "left_semi"),
        ]
        short_pruned, long_pruned = map_concurrently(spark, materialize, pruned)
        timestamped = encoded.long.next_purchase(long_pruned).select(
            "basket", "path", "bought_at"
        )
        prefixes = materialize(timestamped, releasing=[*to_release, long_pruned])
        short_paths = extended(short_pruned)
        to_release = [short_pruned, prefixes]

        rare_probes = split_last_code(get_rare_candidates(length)).withColumn(
            "rarest", rarest
        )
        rare_probes = rare_probes.join(all_extensions, ["rarest", "next"]).join(
            prefixes, ["basket", "path"]
        )
        common_prefixes = prefixes.where(is_common).withColumn("rarest", rarest)
        probes = common_prefixes.join(
            common_extensions, ["basket", "rarest"]
        ).unionByName(rare_probes)
        long_paths = probes.where("b.last_at > bought_at").selectExpr(
            "basket", "concat(path, array(next)) AS path", "bought_at AS after", "b"
        )
        frequent = find_frequent(short_paths, long_paths, length)
        all_frequent = all_frequent.union(frequent)
    return with_products(all_frequent, codes)


def _extend_sequences(sequences: DataFrame) -> DataFrame:
    """Extend each sequence with every ``tail`` product (as ``latest``), at its first purchase."""
    first_purchase_sql = "tail[int(array_position(tail.product_id, product)) - 1]"
    inline_sql = f"inline(transform(array_distinct(tail.product_id), product -> {first_purchase_sql}))"
    return (
        sequences.drop("after", "latest")
        .withColumnRenamed("bought_at", "after")
        .selectExpr("*", f"{inline_sql} AS (bought_at, latest)")
        .withColumn("products", F.concat("products", F.array("latest")))
        .withColumn(
            "tail", F.expr("filter(tail, later -> later.bought_at > bought_at)")
        )
    )


def _evaluate_once(sql_expr: str) -> Column:
    return once(F.expr(sql_expr))
