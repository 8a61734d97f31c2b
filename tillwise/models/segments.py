"""Customer segmentation by k-means clustering on each customer's category mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import array_of
from tillwise.operators.lines import count_lines
from tillwise.workspace import materialize

# Categories come from a code list, so their cardinality does not grow with sales volume.
MAX_CATEGORIES = 10_000


def category_profiles(purchases: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return each customer's ``line_count`` and ``profile`` of shares, plus the category order."""
    counts = materialize(count_lines(purchases, "customerid", "category"))
    category_rows = (
        counts.select("category")
        .distinct()
        .orderBy("category")
        .take(MAX_CATEGORIES + 1)
    )
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(f"Profiles take at most {MAX_CATEGORIES} categories")
    categories = [row.category for row in category_rows]

    customer_counts = counts.groupBy("customerid").agg(
        F.sum("line_count").alias("line_count"),
        F.map_from_entries(F.collect_list(F.struct("category", "line_count"))).alias(
            "mix"
        ),
    )
    profile = F.transform(
        F.lit(categories).cast("array<string>"),
        lambda category: F.zeroifnull(F.col("mix")[category]) / F.col("line_count"),
    )
    return (
        customer_counts.select("customerid", "line_count", profile.alias("profile")),
        categories,
    )


def cluster_customers(
    purchases: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each customer's ``segment`` and squared ``distance`` from its mean profile."""
    profiles, categories = category_profiles(purchases)
    if not categories:
        return profiles.selectExpr(
            "customerid", "line_count", "0 AS segment", "0D AS distance"
        )
    features = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        features
    )
    assignments = materialize(model.transform(features).drop("features"))

    # Recompute the means because the model's centroids lag one step behind the final assignment.
    mean = array_of("avg(profile[{i}])", len(categories)).alias("mean")
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, average: F.pow(share - average, 2)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    centroids = F.broadcast(assignments.groupBy("segment").agg(mean))
    return assignments.join(centroids, "segment").select(
        "customerid", "line_count", "segment", distance.alias("distance")
    )
