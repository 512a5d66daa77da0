"""Group segmentation by k-means clustering on listed topics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, greatest, lit, size, sqrt

from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.insights.topics import materialize_groups_with_topics
from turnout.sources.scratch import materialize

NUM_SEGMENTS = 20
SEED = 7


def segment_groups(groups: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each group's k-means ``segment`` and squared ``distance`` to the segment's centroid.

    Groups are encoded as L2-normalized binary topic vectors, so long topic lists do not dominate.
    The centroids are broadcast to every task and have one dimension per topic.
    """
    num_topics = groups.select(explode("topics")).distinct().count()
    if not num_topics:
        return _with_distance(groups.withColumn("segment", lit(0)))
    vectorizer = CountVectorizer(
        inputCol="topics", outputCol="listed", vocabSize=num_topics
    )
    vectorized = vectorizer.fit(groups).transform(groups)
    normalized = Normalizer(inputCol="listed", outputCol="features").transform(
        vectorized
    )
    k_means = KMeans(
        k=num_segments, seed=SEED, maxIter=50, tol=1e-3, predictionCol="segment"
    )
    assignments = (
        k_means.fit(normalized)
        .transform(normalized)
        .select("group_id", "topics", "segment")
    )
    return _with_distance(materialize(assignments, "segments"))


def cluster_groups_by_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's groups into twenty segments by their listed topics."""
    return segment_groups(materialize_groups_with_topics(load_facts(spark, data_dir)))


def _with_distance(assignments: DataFrame) -> DataFrame:
    """Compute each sparse unit vector's squared centroid distance: 1 - 2 (x . mean) + |mean|^2."""
    entries = assignments.select(
        "group_id",
        col("segment").cast("long"),
        (1 / sqrt(size("topics"))).alias("value"),
        explode("topics").alias("topic"),
    )
    segment_sizes = assignments.groupBy("segment").count()
    topic_sums = entries.groupBy("segment", "topic").agg(F.sum("value").alias("sum"))
    centroids = topic_sums.join(segment_sizes, "segment").select(
        "segment", "topic", (col("sum") / col("count")).alias("mean")
    )
    centroids = materialize(centroids, "segment-means")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean") ** 2).alias("norm")
    )
    dot_products = (
        skew_safe_join(entries, centroids, ["segment", "topic"])
        .groupBy("group_id", "segment")
        .agg(F.sum(col("value") * col("mean")).alias("product"))
    )
    distance = greatest(1 - 2 * col("product") + col("norm"), lit(0.0))
    # Safe to broadcast: there is only one norm per segment.
    return dot_products.join(broadcast(squared_norms), "segment").select(
        "group_id", "segment", distance.alias("distance")
    )
