"""Find the most similar description by Jaccard similarity of word sets.

Short descriptions are joined on their shared word subsets. Of all candidates that contain a given
subset, only the shortest can be the best match, so each subset is looked up once and yields one
candidate, however frequent its words are.

Long descriptions have too many subsets, so they use prefix filtering with words ordered by
ascending frequency. Similar descriptions share an early word, and the later the first shared word,
the lower the upper bound on their similarity. Each query therefore probes its rarest indexed word
first, and then only the words that could still yield an equally good match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.shuffles import (
    GroupedLists,
    repartition_by_load,
    rebalance_for_join,
)
from tillwise.workspace import materialize

MAX_SHORT_TEXT_WORDS = 8

_WORDS_EXPR = """array_sort(array_distinct(
    transform(regexp_extract_all(text, '[A-Za-z0-9]+', 0), word -> lower(word))))"""


def find_best_matches(
    queries: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the queries that match on ``text``, with the best ``name`` and ``similarity``.

    Words are case-insensitive runs of ASCII letters and digits. Ties go to the smallest name.
    """
    queries = queries.withColumn("words", F.expr(_WORDS_EXPR))
    candidate_sets = candidates.groupBy(F.expr(_WORDS_EXPR).alias("words")).agg(
        F.min("name").alias("name")
    )
    candidate_sets = materialize(candidate_sets)
    query_sets = materialize(queries.select("words").distinct())
    is_short = F.size("words") <= MAX_SHORT_TEXT_WORDS
    matches = _match_by_shared_subsets(
        query_sets.where(is_short), candidate_sets.where(is_short), min_similarity
    )
    remaining = (query_sets.where(~is_short), candidate_sets), (
        query_sets.where(is_short),
        candidate_sets.where(~is_short),
    )
    for query_batch, candidate_batch in remaining:
        if not (query_batch.isEmpty() or candidate_batch.isEmpty()):
            matches = matches.union(
                _match_by_rare_words(query_batch, candidate_batch, min_similarity)
            )
    return queries.join(rebalance_for_join(_select_best_match(matches)), "words").drop(
        "words"
    )


def _select_best_match(matches: DataFrame) -> DataFrame:
    best_name = F.min(F.struct(-F.col("similarity"), "name"))["name"].alias("name")
    return matches.groupBy("words").agg(
        F.max("similarity").alias("similarity"), best_name
    )


def _match_by_shared_subsets(
    queries: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a superset of the best matches by joining on word subsets.

    Similarity is underestimated when a pair shares more words than the joined subset.
    """

    def explode_subsets(df: DataFrame) -> DataFrame:
        subset_expr = (
            "array_join(filter(words, (word, at) -> getbit(mask, at) = 1), ' ')"
        )
        return (
            repartition_by_load(df.where("size(words) > 0"), load, "words")
            .withColumn(
                "mask", F.expr("explode(sequence(1, shiftleft(1, size(words)) - 1))")
            )
            .where(F.bit_count("mask") / F.size("words") >= min_similarity)
            .withColumn("shared", F.expr(subset_expr))
        )

    word_sets = queries.union(candidates.select("words")).where("size(words) > 0")
    load = word_sets.selectExpr("sum(shiftleft(1, size(words)))").first()[0] or 0
    candidate_subsets = explode_subsets(candidates).selectExpr(
        "shared", "struct(size(words) AS size, name) AS donor"
    )
    candidate_subsets = repartition_by_load(candidate_subsets, load, "shared")
    shortest = candidate_subsets.groupBy("shared").agg(F.min("donor").alias("donor"))
    query_subsets = explode_subsets(queries).selectExpr(
        "words", "shared", "bit_count(mask) AS common"
    )
    matches = query_subsets.join(shortest.hint("merge"), "shared").selectExpr(
        "words",
        "common / (size(words) + donor.size - common) AS similarity",
        "donor.name",
    )
    return matches.where(F.col("similarity") >= min_similarity)


def _match_by_rare_words(
    queries: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a superset of the best matches by prefix filtering, for texts of any length."""
    word_counts = materialize(
        candidates.select(F.explode("words").alias("word")).groupBy("word").count()
    )

    def explode_prefixes(df: DataFrame) -> DataFrame:
        """Return each prefix ``word`` with its similarity ``bound`` as the first shared word."""
        exploded = df.withColumn("word", F.explode("words")).join(
            word_counts, "word", "left"
        )
        rank = F.row_number().over(Window.partitionBy("words").orderBy("count", "word"))
        bounded = exploded.withColumn(
            "bound", (F.size("words") - rank + 1) / F.size("words")
        )
        return bounded.where((F.col("bound") >= min_similarity) & F.isnotnull("count"))

    postings = explode_prefixes(candidates).selectExpr(
        "word", "words AS theirs", "name"
    )
    inverted_index = GroupedLists(postings, "word", ["theirs"])
    probes = explode_prefixes(queries)
    is_first = F.col("bound") == F.max("bound").over(Window.partitionBy("words"))
    probes = materialize(probes.withColumn("is_first", is_first))

    def score_matches(probe_batch: DataFrame) -> DataFrame:
        jaccard_expr = (
            "size(array_intersect(words, theirs)) / size(array_union(words, theirs))"
        )
        matches = inverted_index.join(probe_batch).selectExpr(
            "words", f"{jaccard_expr} AS similarity", "name"
        )
        return matches.where(F.col("similarity") >= min_similarity)

    initial_matches = materialize(
        _select_best_match(score_matches(probes.where("is_first")))
    )
    viable_probes = probes.join(initial_matches, "words", "left").where(
        "bound >= zeroifnull(similarity)"
    )
    additional_matches = score_matches(
        viable_probes.where("NOT is_first").select("words", "word")
    )
    return initial_matches.union(additional_matches)
