"""Graph analyses of groups linked by shared members and venues linked by proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnout.operators.components import connected_components
from turnout.operators.keyed import first_by_key, last_by_key
from turnout.operators.overlap import build_overlap_edges, find_overlapping_pairs
from turnout.operators.pagerank import page_rank
from turnout.operators.proximity import build_proximity_edges
from turnout.operators.sequences import with_previous_values
from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import ARRIVAL_ORDER
from turnout.sources.scratch import materialize

PAGERANK_ITERATIONS = 20
SITE_DISTANCE_METRES = 50


def get_memberships(facts: DataFrame) -> DataFrame:
    """Return distinct ``(group_id, member_id)`` pairs with a yes RSVP, even if later withdrawn."""
    memberships = facts.filter(col("response") == "yes").select("group_id", "member_id")
    return memberships.dropna().distinct()


def compute_audience_overlap(facts: DataFrame) -> DataFrame:
    """Return group pairs with at least two shared members, and their Jaccard similarity."""
    memberships = _materialize_memberships(facts)
    pairs = materialize(find_overlapping_pairs(memberships), "overlaps")
    group_sizes = memberships.groupBy("owner").count()
    for side in ("a", "b"):
        pairs = skew_safe_join(pairs, group_sizes.toDF(side, f"members_{side}"), [side])
    union_size = col("members_a") + col("members_b") - col("shared")
    return pairs.select(
        col("a").alias("group_a"),
        col("b").alias("group_b"),
        col("shared").alias("shared_members"),
        "members_a",
        "members_b",
        (col("shared") / union_size).alias("overlap"),
    )


def find_communities(facts: DataFrame) -> DataFrame:
    """Find connected components of groups, linking groups that share at least two members."""
    memberships = _materialize_memberships(facts)
    groups = memberships.select(col("owner").alias("node")).distinct()
    components = connected_components(groups, build_overlap_edges(memberships))
    return components.toDF("group_id", "community_id", "community_size")


def compute_influence(
    facts: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank over groups, linking each member's groups in order of first RSVP."""
    key_cols = ["member_id", "group_id"]
    first_rsvps = first_by_key(
        facts.select(*key_cols, *ARRIVAL_ORDER).dropna(subset=key_cols), key_cols
    )
    first_rsvps = materialize(first_rsvps, "first-answers")
    transitions = with_previous_values(
        first_rsvps, ["member_id"], ARRIVAL_ORDER, ["group_id"]
    )
    edges = (
        transitions.filter(col("position") > 1)
        .groupBy("previous_group_id", "group_id")
        .count()
    )
    groups = first_rsvps.select(col("group_id").alias("node")).distinct()
    scores = page_rank(groups, edges.toDF("source", "target", "weight"), iterations)
    return scores.toDF("group_id", "score")


def cluster_venues_into_sites(
    facts: DataFrame, radius_metres: float = SITE_DISTANCE_METRES
) -> DataFrame:
    """Cluster venues into sites by transitively linking those at most ``radius_metres`` apart.

    Uses each venue's latest valid coordinates. (0, 0) is a placeholder and is ignored.
    """
    lat, lon = col("venue_lat"), col("venue_lon")
    has_valid_coords = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    locations = facts.filter(col("venue_id").isNotNull() & has_valid_coords).select(
        col("venue_id").alias("node"),
        lat.alias("lat"),
        lon.alias("lon"),
        *ARRIVAL_ORDER,
    )
    venues = materialize(
        last_by_key(locations, ["node"]).drop(*ARRIVAL_ORDER), "venues"
    )
    components = connected_components(
        venues.select("node"), build_proximity_edges(venues, radius_metres)
    )
    return components.toDF("venue_id", "site_id", "site_size")


def group_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member overlap between pairs of groups in the archive."""
    return compute_audience_overlap(load_facts(spark, data_dir))


def group_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's groups into communities connected by shared members."""
    return find_communities(load_facts(spark, data_dir))


def group_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive's groups by PageRank over member transitions between groups."""
    return compute_influence(load_facts(spark, data_dir))


def venue_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate venues by clustering nearby ones into sites."""
    return cluster_venues_into_sites(load_facts(spark, data_dir))


def _materialize_memberships(facts: DataFrame) -> DataFrame:
    return materialize(get_memberships(facts).toDF("owner", "item"), "memberships")
