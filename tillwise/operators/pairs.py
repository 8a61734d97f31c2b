"""Exact counts of the baskets that two products share, without pairing up whole bulk baskets.

An ordinary basket is small by definition, so its pairs are simply listed and counted. A bulk basket
would give quadratically many. For each of its products it is therefore either *walked*, one slice
per join key, or only *probed* for the companions that the product's other baskets brought up.

Pairs far outnumber holdings, and most occur once, so they are not shuffled as rows. A holding ``a``
travels to its product's task with lists of the later holdings ``b`` of its basket, rare products
coming first, and the pairs are made and summed there. Only popular products, which would overload
that task, have their few distinct pairs summed where they arise.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.operators.baskets import Baskets
from tillwise.operators.projections import assign_rarity_codes
from tillwise.operators.shuffles import (
    broadcast_if_small,
    repartition_by_load,
    rebalance_for_join,
    salted_join,
)
from tillwise.workspace import materialize

# Named sums over a pair's shared baskets. Each is a SQL expression in which {a} and {b} stand for
# the premise's and the conclusion's holding, as in "{a}.weight".
SumExpressions = Mapping[str, str]

# A product with more buyers than this is not left to one task.
POPULAR_BUYERS = 5_000

_PAIRS_PER_LIST = 11
_HIT_SUMS: SumExpressions = {"hits": "1"}
_UNREACHABLE_HITS = 2**63 - 1


def pairs_reaching(
    baskets: Baskets,
    needed: Column,
    tallies: SumExpressions | None = None,
    among: Column | None = None,
) -> DataFrame:
    """All ordered pairs ``premise``, ``conclusion`` whose ``hits`` reach the premise's ``needed``.

    ``needed`` and ``among`` are computed from ``baskets.products``. A product whose ``needed`` is
    null is no premise, and one that fails ``among`` takes no part at all. The result also has the
    sum of each tally, and both products' totals as ``premise_*`` and ``conclusion_*``.
    """
    baskets.summarize()
    tallies = {**_HIT_SUMS, **(tallies or {})}
    products = baskets.products if among is None else baskets.products.where(among)
    products = products.withColumn("needed", needed)
    details = _get_detail_columns(tallies)
    holdings = baskets.holdings.select("basket", "product_id", *details)

    bulk = materialize(
        flag_probed_items(holdings.join(baskets.bulk, "basket"), products)
    )
    codes = _encode_products(_compute_hit_thresholds(products, bulk))
    walked = materialize(
        _aggregate_directed_pairs(
            baskets, codes, bulk.where("NOT probed"), bulk, tallies
        )
    )
    has_probes = F.col("source") % 2 == 1
    probed = _add_probe_totals(walked.where(has_probes), bulk, codes, tallies)
    counted = walked.where(~has_probes).unionByName(probed)
    named_pairs = _decode_pairs(counted, codes.select("code", *products.columns))
    return named_pairs.where("hits >= premise_needed")


def count_all_pairs(baskets: Baskets) -> DataFrame:
    """Every pair that shares a basket, once, with its ``hits`` and both products' totals.

    The smaller product is the ``premise``. This is quadratic in the size of a bulk basket, and is
    meant for jobs whose result is that very list.

    Only codes travel to be counted. Each count then goes back to one *shelf* that holds the pair,
    an ordinary basket or a slice of a bulk one, where the products and their totals are at hand.
    """
    baskets.summarize()
    fields = ("product_id", "line_count", "buyers")
    codes = assign_rarity_codes(baskets.products.select(*fields))
    codes = codes.withColumn("entry", F.struct("code", *fields))
    holdings = baskets.holdings.select("basket", "product_id")
    place = F.struct("basket", F.pmod(F.xxhash64("code"), "slices").alias("shelf"))
    bulk = holdings.join(baskets.bulk, "basket").join(codes, "product_id")
    bulk = materialize(bulk.select("basket", "slices", "code", place.alias("place")))
    load = _PAIRS_PER_LIST * _load(baskets, bulk)

    placed = holdings.join(codes, "product_id").join(baskets.bulk, "basket", "left")
    shelves = (
        repartition_by_load(placed.select(place.alias("place"), "entry"), load, "place")
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
    )
    lists = _with_later_codes(shelves, bulk)
    is_popular = F.col("code") > codes.where(F.col("buyers") <= POPULAR_BUYERS).count()
    parts = repartition_by_load(lists.where(~is_popular), load, "code"), lists.where(
        is_popular
    )
    entries = broadcast_if_small(codes.select("code", "entry"))
    rare, popular = (_count_pairs_by_bucket(part, entries) for part in parts)
    counts = repartition_by_load(rare.union(popular), load, "place")

    own = F.expr(
        "coalesce(visitor, entries[int(array_position(entries.code, code)) - 1])"
    )
    paired = (
        counts.join(shelves.hint("merge"), "place")
        .select("entries", "marks", own.alias("a"))
        .selectExpr("entries", "a", "inline(marks)")
        .selectExpr("a", "hits", "word", "mask", "posexplode(entries) AS (index, b)")
        .where("index div 64 = word AND getbit(mask, index % 64) = 1")
    )
    suffixes = {"product_id": "", "line_count": "_line_count", "buyers": "_buyers"}
    sides = (
        f"if(a.product_id < b.product_id, {first}.{name}, {second}.{name}) AS {role}{suffix}"
        for role, first, second in (("premise", "a", "b"), ("conclusion", "b", "a"))
        for name, suffix in suffixes.items()
    )
    return paired.selectExpr(*sides, "hits")


def count_pairs_excluding_skipped(
    baskets: Baskets, bulk: DataFrame, skipped: DataFrame
) -> DataFrame:
    """Ordered pairs and their ``hits``, leaving out the bulk baskets that the premise skips.

    ``bulk`` has the holdings of the bulk baskets with their ``slices``, and ``skipped`` has some.
    """
    codes = _encode_products(
        baskets.products.selectExpr("product_id", "buyers", "1 AS bar", "0 AS probes")
    )
    walkers = bulk.join(skipped, ["basket", "product_id"], "left_anti")
    # Exploded rows look as small as their source, and must not be broadcast for that.
    names = broadcast_if_small(codes.select("code", "product_id"))
    return _decode_pairs(
        _aggregate_directed_pairs(baskets, codes, walkers, bulk, _HIT_SUMS), names
    )


def count_pairs_containing(baskets: Baskets, products: Sequence) -> DataFrame:
    """Every ordered pair that includes one of a few given ``products``, with its ``hits``."""
    holdings = baskets.holdings.selectExpr("basket", "product_id AS b")
    is_chosen = F.col("b").isin(list(products))
    chosen = holdings.where(is_chosen).withColumnRenamed("b", "a")
    met = holdings.join(chosen, "basket").where(~is_chosen | F.expr("a < b"))
    counted = met.groupBy("a", "b").agg(F.count("*").alias("hits"))
    return counted.selectExpr("stack(2, a, b, b, a) AS (premise, conclusion)", "hits")


def with_totals(
    pairs: DataFrame,
    products: DataFrame,
    roles: Sequence[str] = ("premise", "conclusion"),
) -> DataFrame:
    """Add the columns of ``products`` for each role, under names such as ``premise_buyers``."""
    totals = [name for name in products.columns if name != "product_id"]
    for role in roles:
        renamed = (f"{name} AS {role}_{name}" for name in totals)
        pairs = pairs.join(products.selectExpr(f"product_id AS {role}", *renamed), role)
    return pairs


def shared_baskets(pairs: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each pair once per ``basket`` that holds both products, with the holdings ``a`` and ``b``.

    The baskets of the rarer product, by ``premise_buyers`` and ``conclusion_buyers``, are probed
    for the other one.
    """
    entry = F.struct(*(name for name in holdings.columns if name != "basket"))

    def side(role: str) -> DataFrame:
        return holdings.select(
            "basket", F.col("product_id").alias(role), entry.alias(f"of_{role}")
        )

    def oriented(first: str, second: str) -> Column:
        return F.expr(f"if(premise_buyers <= conclusion_buyers, {first}, {second})")

    roles = {
        "rare": oriented("premise", "conclusion"),
        "common": oriented("conclusion", "premise"),
    }
    sides = {
        "a": oriented("of_rare", "of_common"),
        "b": oriented("of_common", "of_rare"),
    }
    return (
        pairs.withColumns(roles)
        .join(side("rare").hint("merge"), "rare")
        .join(side("common"), ["basket", "common"])
        .select(*pairs.columns, "basket", *alias_columns(sides))
    )


def rarity_sort_key(role: str) -> Column:
    """The ``premise`` or ``conclusion`` of a pair as a value that sorts rare products first."""
    return F.struct(
        F.col(f"{role}_buyers").alias("buyers"), F.col(role).alias("product_id")
    )


def flag_probed_items(bulk: DataFrame, products: DataFrame) -> DataFrame:
    """Mark the holdings of bulk baskets as ``probed`` or not; null for what is no premise.

    A product walks a basket only if that has at most ``1 / needed`` of the slices of all the
    product's baskets. Fewer than ``needed`` baskets can be larger, so a companion with enough hits
    always turns up in one that is walked. Probing the rest takes fewer steps than walking would.
    """
    extra_slices = bulk.groupBy("product_id").agg(F.expr("sum(slices - 1) AS extra"))
    loads = extra_slices.join(products, "product_id").selectExpr(
        "product_id", "needed", "buyers + extra AS all_slices"
    )
    weighed = bulk.join(rebalance_for_join(loads), "product_id")
    return weighed.selectExpr(*bulk.columns, "slices * needed > all_slices AS probed")


def _with_later_codes(shelves: DataFrame, bulk: DataFrame) -> DataFrame:
    """Each holding's ``code`` with the ``later`` ones that each shelf of its basket begins with."""
    at_home = shelves.selectExpr(
        "place", "entries.code AS held", "posexplode(entries.code) AS (index, code)"
    ).selectExpr("place.*", "code", "slice(held, 1, index) AS later")
    held = F.sort_array(F.collect_list("code"), asc=False).alias("held")
    others = bulk.groupBy("basket", "slices", F.col("place.shelf").alias("shelf")).agg(
        held
    )
    visiting = (
        salted_join(bulk, others, "basket", F.col("held")[0])
        .where("place.shelf != shelf")
        .selectExpr(
            "basket", "shelf", "code", "filter(held, other -> other > code) AS later"
        )
    )
    return at_home.union(visiting).where("size(later) > 0")


def _count_pairs_by_bucket(lists: DataFrame, entries: DataFrame) -> DataFrame:
    """For a ``code`` and a shelf, ``marks`` for the pairs that this shelf is to list.

    A mark has a number of ``hits``, and a ``mask`` with a bit for each entry that it applies to,
    64 entries to a ``word``. A bulk basket's shelf may lack the code, and gets it as a ``visitor``.
    """
    chosen = {name: F.min_by(name, "draw") for name in ("basket", "shelf", "index")}
    visitor = F.when(F.isnotnull("shelf"), F.col("entry")).alias("visitor")
    return (
        lists.withColumn("draw", F.xxhash64("basket"))
        .selectExpr("*", "posexplode(later) AS (index, partner)")
        .groupBy("code", "partner")
        .agg(F.count("*").alias("hits"), *alias_columns(chosen))
        .groupBy(
            "code", "basket", "shelf", "hits", F.expr("index div 64").alias("word")
        )
        .agg(F.expr("bit_or(shiftleft(1L, index % 64)) AS mask"))
        .groupBy("code", "basket", "shelf")
        .agg(F.collect_list(F.struct("word", "hits", "mask")).alias("marks"))
        .join(entries, "code")
        .select(F.struct("basket", "shelf").alias("place"), "code", "marks", visitor)
    )


def _compute_hit_thresholds(products: DataFrame, bulk: DataFrame) -> DataFrame:
    """Each product's ``bar``: the hits that a companion needs even if every probe finds it."""
    probes = (
        bulk.where("probed").groupBy("product_id").agg(F.count("*").alias("probes"))
    )
    counted = products.join(probes, "product_id", "left").fillna({"probes": 0})
    return counted.withColumn("bar", F.expr("needed - probes"))


def _encode_products(bars: DataFrame) -> DataFrame:
    """Give each product a number to travel as. That ``code`` is odd if it has ``probes``."""
    bar = F.coalesce("bar", F.lit(_UNREACHABLE_HITS))
    code = F.expr("2 * monotonically_increasing_id() + int(probes > 0)")
    return materialize(bars.withColumns({"bar": bar, "code": code}))


def _decode_pairs(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Turn ``source`` and ``target`` into products with their totals, by one join for each."""
    totals = [name for name in codes.columns if name not in ("code", "product_id")]
    for end, role in (("source", "premise"), ("target", "conclusion")):
        renamed = (f"{name} AS {role}_{name}" for name in totals)
        side = codes.selectExpr(f"code AS {end}", f"product_id AS {role}", *renamed)
        pairs = pairs.join(side, end).drop(end)
    return pairs.select(
        "premise", "conclusion", *pairs.drop("premise", "conclusion").columns
    )


def _get_detail_columns(tallies: SumExpressions) -> list[str]:
    """The columns of the holdings that the tallies read."""
    return sorted(set(re.findall(r"\{[ab]\}\.(\w+)", " ".join(tallies.values()))))


def _build_regular_basket_lists(
    baskets: Baskets, holdings: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Each holding ``a`` of an ordinary basket, with an array per field of the greater ones."""
    ordinary = holdings.join(baskets.bulk, "basket", "left_anti").select("basket", "a")
    return (
        repartition_by_load(ordinary, baskets.holdings.count(), "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("a")).alias("entries"))
        .select("entries", *(f"entries.{name}" for name in fields))
        .selectExpr(
            *fields, "posexplode(slice(entries, 1, size(entries) - 1)) AS (index, a)"
        )
        .selectExpr(
            "a",
            *(f"slice({name}, index + 2, size({name})) AS {name}" for name in fields),
        )
    )


def _load(baskets: Baskets, walkers: DataFrame) -> int:
    """How often a holding meets a basket or a slice of one."""
    visits = baskets.holdings.selectExpr("1L AS slices").union(walkers.select("slices"))
    return visits.agg(F.sum("slices")).first()[0] or 0


def _aggregate_pairs(
    lists: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    sums: Sequence[str],
    load: int,
) -> DataFrame:
    """The ``sums`` by ``keys``, over each holding ``a_*`` with every ``b_*`` of its arrays.

    The first key names the holding's product.
    """
    own = (f"a.{name} AS a_{name}" for name in lists.schema["a"].dataType.names)
    lists = lists.selectExpr("*", *own).drop("a")
    partners = F.inline(F.arrays_zip(*fields)).alias(*(f"b_{name}" for name in fields))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.select("*", partners).groupBy(*keys).agg(*map(F.expr, sums))

    is_popular = F.col("a_buyers") > POPULAR_BUYERS
    # The wider a pair's row, the fewer holdings a task can take.
    gathered = repartition_by_load(
        lists.where(~is_popular), load * (4 + len(keys) + len(sums)), keys[0]
    )
    return totals(gathered).union(totals(lists.where(is_popular)))


def _expand_bulk_pairs(walkers: DataFrame, bulk: DataFrame) -> DataFrame:
    """Each walking holding ``a`` with every other holding ``b`` of its bulk basket."""
    left = walkers.select("basket", "slices", "a")
    right = bulk.selectExpr("basket", "slices", "a AS b")
    met = salted_join(left, right, "basket", "b.code")
    return met.where("a.code != b.code").select("a", "b")


def _aggregate_directed_pairs(
    baskets: Baskets,
    codes: DataFrame,
    walkers: DataFrame,
    bulk: DataFrame,
    tallies: SumExpressions,
) -> DataFrame:
    """Tallies over ordinary and walked baskets, from the code ``source`` to the code ``target``.

    Every pair that reaches its source's bar is there. Both directions share one row until they are
    summed. It belongs to the product with the lower bar, so a pair below that bar can go at once.
    """
    fields = ("code", *_get_detail_columns(tallies))
    codes = codes.select("product_id", "code", "bar", "buyers")
    entries, walking, shelved = (
        rows.join(codes, "product_id").withColumn(
            "a", F.struct("bar", "buyers", *fields)
        )
        for rows in (baskets.holdings, walkers.drop("buyers"), bulk.drop("buyers"))
    )
    mutual = (
        _build_regular_basket_lists(baskets, entries, fields)
        .where(F.col("a.bar") < _UNREACHABLE_HITS)
        .selectExpr("*", "true AS up", "true AS down")
    )
    partners = (f"array(if(up, b.{name}, a.{name})) AS {name}" for name in fields)
    one_way = (
        _expand_bulk_pairs(walking, shelved)
        .withColumn("up", F.expr("a < b"))
        .selectExpr("if(up, a, b) AS a", *partners, "up", "NOT up AS down")
    )
    flat = {
        name: re.sub(r"(\{[ab]\})\.", r"\1_", tally) for name, tally in tallies.items()
    }
    sums = [
        f"sum(if({way}, {tally.format(a=a, b=b)}, 0)) AS {name}_{way}"
        for way, a, b in (("up", "a", "b"), ("down", "b", "a"))
        for name, tally in flat.items()
    ]
    keys = ("a_code", "b_code", "a_bar")
    summed = _aggregate_pairs(
        mutual.unionByName(one_way), fields, keys, sums, _load(baskets, walkers)
    )

    def direction(premise: str, conclusion: str, way: str) -> str:
        values = ", ".join(f"{name}_{way} AS {name}" for name in tallies)
        return f"struct({premise} AS source, {conclusion} AS target, {values})"

    directions = direction("a_code", "b_code", "up"), direction(
        "b_code", "a_code", "down"
    )
    return (
        summed.where("greatest(hits_up, hits_down) >= a_bar")
        .selectExpr("a_bar", f"inline(array({', '.join(directions)}))")
        .where("hits >= a_bar")
        .drop("a_bar")
    )


def _add_probe_totals(
    pairs: DataFrame, bulk: DataFrame, codes: DataFrame, tallies: SumExpressions
) -> DataFrame:
    """Complete each pair's tallies by looking for its target in the baskets that are probed."""
    coded = bulk.join(codes.select("product_id", "code", "bar"), "product_id")
    coded = coded.withColumn(
        "a", F.struct(F.lit(True).alias("is_held"), *_get_detail_columns(tallies))
    )
    asking = coded.where("probed").selectExpr("basket", "code AS source", "bar", "a")
    members = coded.selectExpr("basket", "code AS target", "a AS b")
    totals = (
        F.expr(
            f"max({name}) + sum(if(b IS NULL, 0, {tally.format(a='a', b='b')})) AS {name}"
        )
        for name, tally in tallies.items()
    )
    return (
        pairs.join(asking.hint("merge"), "source")
        .where("hits >= bar")
        .join(members, ["basket", "target"], "left")
        .groupBy("source", "target")
        .agg(*totals)
    )
