"""SparkSession setup with defaults tuned for basket mining."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions (best sellers, walk-in accounts) even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs repeat the same stages, so cache their generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster config override the defaults."""
    context = SparkContext.getOrCreate(
        SparkConf().setAll(list((settings or {}).items()))
    )
    existing_conf = dict(context.getConf().getAll())
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if key not in existing_conf
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
