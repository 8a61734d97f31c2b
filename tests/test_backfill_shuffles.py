"""Tests that the backfill reduces ``created_at`` to a day number before joining the sales tables."""

from tests.shuffled import (
    collect_with_plans,
    shuffled_columns,
    session_without_broadcasts,
)
from tillwise.plans.maintenance import weekly_rule_backfill


def test_backfill_shuffles_day_instead_of_created_at(spark, corner_shop, capsys):
    session = session_without_broadcasts(spark)
    rows, plans = collect_with_plans(
        lambda: weekly_rule_backfill(session, corner_shop), capsys
    )
    assert rows and shuffled_columns(plans) & {"day", "created_at"} == {"day"}
