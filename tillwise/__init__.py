"""Market-basket analytics on Spark: mine association rules from a shop's sales tables."""

from tillwise.operators.baskets import Baskets
from tillwise.operators.mining import mine_rules
from tillwise.operators.rule_tables import rule_table
from tillwise.sources.database import Database
from tillwise.sources.folder_table import FolderTable
from tillwise.sources.shop import Shop, read_shop
from tillwise.thresholds import Thresholds

__all__ = [
    "Baskets",
    "Database",
    "FolderTable",
    "Shop",
    "Thresholds",
    "mine_rules",
    "read_shop",
    "rule_table",
]
