"""PII detection and redaction using validated regex matches and identifiers inferred from context.

Validated matches seed a bootstrapping process (Brin, 1998; Agichtein and Gravano, 2000). The words
around each mention form lexical patterns. A pattern is scored by the values it matches, and a
value takes the score of its best pattern. The implementation uses only the DataFrame API.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    aggregate_for_skew_join,
    with_surrogate_key,
    materialize_to_scratch,
)

VALIDATED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*VALIDATED_KINDS, "identifier")

# Lookbehinds and possessive quantifiers keep matching linear and stack-safe on very long runs.
_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "identifier": r"(?<![\w./-])(?=[A-Za-z_./-]*+[0-9])\w++(?:[./-]\w++)*+",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PII_PREFILTER_PATTERN = "[0-9@]"
_MIN_IDENTIFIER_LENGTH = 6
_MARK, _MARK_STAND_IN = "\x01", "\x02"


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.6,
    min_support: int = 3,
) -> DataFrame:
    """Return each input ``row`` with its PII ``spans``: kind, start and exclusive end.

    Email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers are
    matched leftmost first, without overlap within a kind. These matches and the optional
    ``seeds.value`` column have score 1. A pattern's confidence is the total score of its distinct
    values divided by (their count + 1). A pattern that has ``min_support`` known values and meets
    ``min_confidence`` propagates its confidence to its other values: words of six or more
    characters that contain a digit. Those values are tagged as ``identifier`` wherever they occur
    and contribute to pattern scores in the next round.

    Offsets are in code points, and spans are sorted by kind, then start. Null or empty text has no
    spans. Every input row produces one output row, even if its id is null or duplicated, and
    duplicates do not affect scores.
    """
    rows = with_surrogate_key(documents, "doc_id", "text")
    text = F.col("row.text").cast("string")
    may_contain_pii = F.coalesce(text.rlike(_PII_PREFILTER_PATTERN), F.lit(False))
    mentions = materialize_to_scratch(
        _extract_mentions(
            rows.where(may_contain_pii).select("place", text.alias("text"))
        )
    )

    validated = mentions.where(F.col("kind").isin(*VALIDATED_KINDS))
    seed_values = validated.select("value")
    seed_values = (
        seed_values
        if seeds is None
        else seed_values.union(seeds.select("value").dropna())
    )
    scored_values = _bootstrap(
        _pattern_edges(mentions), seed_values, rounds, min_confidence, min_support
    )
    inferred = mentions.where("kind = 'identifier'").join(
        scored_values, "value", "left_semi"
    )

    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_order, F.struct("kind", "start", "end")))
    )
    doc_spans = validated.unionByName(inferred).groupBy("place")
    doc_spans = doc_spans.agg(
        F.transform(sorted_spans, lambda entry: entry["col2"]).alias("spans")
    )
    annotated = rows.where(may_contain_pii).join(doc_spans, "place", "left")
    annotated = annotated.unionByName(
        rows.where(~may_contain_pii), allowMissingColumns=True
    )
    return annotated.select("row", F.coalesce("spans", F.array()).alias("spans"))


def redact(annotated: DataFrame) -> DataFrame:
    """Return the documents with each ``find_personal_data`` span replaced by a tag like [EMAIL].

    Overlapping or adjacent spans are merged and use the first span's tag. Null text stays null.
    """
    with_bounds = annotated.selectExpr(
        "row",
        "sort_array(transform(spans, span -> struct(span.start, span.kind))) AS opens",
        "array_prepend(sort_array(spans.end), 0L) AS closes",
        "IF(size(spans) > 0, split(row.text, ''), NULL) AS characters",
    )
    # With starts and ends sorted separately, no span covers the gap from an end to the next start.
    segments_sql = """transform(opens, (open, n) -> IF(n > 0 AND open.start <= closes[n], '', concat(
        array_join(slice(characters, closes[n] + 1, open.start - closes[n]), ''),
        '[', upper(open.kind), ']')))"""
    tail_sql = "substring(row.text, element_at(closes, -1) + 1)"
    redacted = F.expr(
        f"IF(characters IS NULL, row.text, concat(array_join({segments_sql}, ''), {tail_sql}))"
    )
    return with_bounds.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract the valid matches of every kind, with their offsets and surrounding context."""
    sanitized = F.replace("text", F.lit(_MARK), F.lit(_MARK_STAND_IN))
    by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.split(
                F.regexp_replace(sanitized, regex, f"{_MARK}$0{_MARK}"), _MARK
            ).alias("parts"),
        )
        for kind, regex in _PII_PATTERNS.items()
    ]
    # Gaps and matches alternate in ``parts``, so a match ends at the running total of lengths.
    split_texts = texts.select("place", F.inline(F.array(*by_kind))).where(
        "size(parts) > 1"
    )
    matches = split_texts.selectExpr(
        "place",
        "kind",
        """inline(transform(sequence(1, size(parts) - 2, 2), at -> struct(
               at, parts[at] AS value, length(parts[at - 1]) + length(parts[at]) AS advance,
               right(parts[at - 1], 48) AS before, left(parts[at + 1], 24) AS after)))""",
    )
    end = F.sum("advance").over(Window.partitionBy("place", "kind").orderBy("at"))
    with_end = matches.repartition("place").withColumn("end", end)
    valid = with_end.withColumn("start", F.col("end") - F.length("value")).where(
        _is_valid()
    )

    is_validated = F.col("kind").isin(*VALIDATED_KINDS)
    asc_window = Window.partitionBy("place").orderBy("start")
    desc_window = Window.partitionBy("place").orderBy(F.desc("start"))
    overlaps_validated = (
        F.max(F.when(is_validated, F.col("end"))).over(asc_window) > F.col("start")
    ) | (F.min(F.when(is_validated, F.col("start"))).over(desc_window) < F.col("end"))
    flagged = valid.withColumn(
        "stands", is_validated | ~F.coalesce(overlaps_validated, F.lit(False))
    )
    return flagged.where("stands").select(
        "place", "kind", "start", "end", "value", "before", "after"
    )


def _is_valid() -> Column:
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    rules = {
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.length(digits).between(13, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
        "identifier": F.length(value) >= _MIN_IDENTIFIER_LENGTH,
    }
    return reduce(
        Column.__and__, ((F.col("kind") != kind) | rule for kind, rule in rules.items())
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index_from_right % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _pattern_edges(mentions: DataFrame) -> DataFrame:
    """Return distinct ``(pattern, value)`` pairs.

    A pattern is one or two context words plus a placeholder for the value.
    """
    words_before, words_after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_prev_word, prev_word = (
        F.try_element_at(words_before, F.lit(index)) for index in (-2, -1)
    )
    patterns = F.array(
        F.concat(prev_word, F.lit(" _")),
        F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _")),
        F.concat(prev_word, F.lit(" _ "), F.get(words_after, 0)),
    )
    edges = mentions.select(F.explode(patterns).alias("pattern"), "value")
    return materialize_to_scratch(edges.dropna().distinct())


def _bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    rounds: int,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return ``(value, score)`` for the seeds and all values found by high-confidence patterns."""
    scores = materialize_to_scratch(seeds.distinct().withColumn("score", F.lit(1.0)))
    for _ in range(rounds):
        patterns = aggregate_for_skew_join(
            edges.join(scores, "value", "left"),
            "pattern",
            confidence=F.sum("score") / (F.count("*") + 1),
            support=F.count("score"),
        ).where(
            (F.col("confidence") >= min_confidence) & (F.col("support") >= min_support)
        )
        inferred = edges.join(patterns, "pattern").select("value", "confidence")
        new_scores = materialize_to_scratch(
            scores.union(inferred).groupBy("value").agg(F.max("score").alias("score"))
        )
        if new_scores.count() == scores.count():
            break
        scores = new_scores
    return scores
