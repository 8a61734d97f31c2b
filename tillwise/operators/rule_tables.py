"""Build the published rule table from mined rules, and compare or merge it with new rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import parse_premise, format_premise, product_text
from tillwise.functions.times import audit_timestamp
from tillwise.operators.mining import confidence_sort_order
from tillwise.operators.ranking import number_rows
from tillwise.sources.schemas import RULE_TABLE_SCHEMA
from tillwise.workspace import materialize

RULE_KEY = ["if_bought", "then_also"]


def with_rule_text(rules: DataFrame) -> DataFrame:
    """Add the published ``if_bought`` and ``then_also`` to rules whose premise is a product set."""
    premise = format_premise(F.col("premise"))
    conclusion = product_text(F.col("conclusion"))
    return rules.withColumns({"if_bought": premise, "then_also": conclusion})


def parse_rule_text(published: DataFrame) -> DataFrame:
    """Parse published rule text into a ``premise`` product set and a ``conclusion`` column."""
    parsed_columns = {
        "premise": parse_premise("if_bought"),
        "conclusion": F.col("then_also"),
    }
    return published.withColumns(parsed_columns)


def rules_to_offers(published: DataFrame) -> DataFrame:
    """Convert published rules to ``rule_id``, ``itemset`` to match and ``product_id`` to offer."""
    return parse_rule_text(published).selectExpr(
        "id AS rule_id", "premise AS itemset", "conclusion AS product_id"
    )


def fill_missing_ids(published: DataFrame) -> DataFrame:
    """Backfill null ids in rule text order, starting after the maximum existing id."""
    max_id, null_count = published.selectExpr("max(id)", "count_if(id IS NULL)").first()
    if not null_count:
        return published
    numbered = number_rows(published.where("id IS NULL"), RULE_KEY, "id")
    backfilled = numbered.withColumn("id", F.col("id") + (max_id or 0))
    return published.where("id IS NOT NULL").unionByName(backfilled)


def build_lookup_feed(published: DataFrame) -> DataFrame:
    """Return one row per ``if_bought`` value, with its distinct conclusions ordered by id."""
    offers = published.groupBy(*RULE_KEY).agg(F.min("id").alias("id"))
    sorted_conclusions = F.sort_array(F.collect_list(F.struct("id", "then_also")))[
        "then_also"
    ]
    return offers.groupBy("if_bought").agg(
        F.min("id").alias("first_id"),
        format_premise(sorted_conclusions).alias("suggestions"),
        F.count("*").alias("suggestion_count"),
    )


def assign_rule_ids(rules: DataFrame) -> DataFrame:
    """Assign consecutive ``id`` values starting at 1, in descending order of confidence."""
    return number_rows(rules, confidence_sort_order(), "id")


def rule_table(rules: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build the five-column published table, sorted by id within each partition and output file."""
    audit_ts = audit_timestamp(run_time)
    numbered = with_rule_text(
        assign_rule_ids(rules.select("premise", "conclusion", "confidence"))
    )
    timestamped = numbered.withColumns({"created_at": audit_ts, "updated_at": audit_ts})
    return timestamped.select(*RULE_TABLE_SCHEMA).sortWithinPartitions("id")


def compare_rules(published: DataFrame, rules: DataFrame) -> DataFrame:
    """Diff published and mined rules, adding ``status``, ``live_rows`` and mined ``confidence``."""
    published_counts = published.groupBy(*RULE_KEY).agg(F.count("*").alias("live_rows"))
    status = (
        F.when(F.isnull("live_rows"), "added")
        .when(F.isnull("confidence"), "dropped")
        .otherwise("kept")
    )
    live_rows = F.zeroifnull("live_rows").alias("live_rows")
    joined = with_rule_text(rules).join(published_counts, RULE_KEY, "full")
    return joined.select(*RULE_KEY, status.alias("status"), live_rows, "confidence")


def merge_rules(
    published: DataFrame, rules: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Return a table of exactly ``rules``, preserving the id and creation time of existing rules.

    Duplicate published rules are deduplicated to the lowest id. New rules, and those that were
    published without an id, are numbered after the maximum existing id.
    """
    audit_ts = audit_timestamp(run_time)
    max_id = published.agg(F.max("id")).first()[0] or 0
    min_id_record = F.min(F.struct("id", "created_at")).alias("old")
    existing = published.where("id IS NOT NULL").groupBy(*RULE_KEY).agg(min_id_record)
    joined = materialize(with_rule_text(rules).join(existing, RULE_KEY, "left"))

    updates = joined.where("old IS NOT NULL").select(*RULE_KEY, "old.*")
    inserts = assign_rule_ids(joined.where("old IS NULL")).select(
        *RULE_KEY, (F.col("id") + max_id).alias("id"), audit_ts.alias("created_at")
    )
    return (
        updates.unionByName(inserts)
        .withColumn("updated_at", audit_ts)
        .select(*RULE_TABLE_SCHEMA)
    )
