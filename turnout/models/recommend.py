"""Group recommendations: the groups that a member is likely to join next.

Members tend to join similar groups in one city. A *niche* is a city or a (city, topic) pair, and a
member's interest in it grows with each group they have joined there. A group's score is the
maximum, over its niches, of that interest times the group's share of the niche's members.

Group ranking within a niche is the same for every member. For a member who has joined k of its
groups, the top five new groups are therefore among the first 5 + k, and only those need scoring.
The result is exact, and the cost scales only with the number of memberships.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from turnout.defaults import RECOMMENDER_CUTOFF
from turnout.functions.clock import epoch_ms, timestamp_literal
from turnout.functions.text import distinct_topics
from turnout.operators.keyed import last_by_key, top_n_by_key
from turnout.operators.sequences import with_previous_values
from turnout.operators.skew import HotKeys, skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.insights.networks import get_memberships
from turnout.schemas import ARRIVAL_ORDER
from turnout.sources.scratch import materialize

TOP_N = 5

# Combined weight of a group's topics, relative to a weight of 1 for its city.
TOPIC_WEIGHT = 3.0

# Interest is summed as fixed-point integers so that rankings are deterministic across task retries.
_POINTS_SCALE = 1_000_000


def recommend(facts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return up to ``top_n`` highest-scoring groups that each member has not joined.

    A group outside all of the member's niches scores 0. Ties are broken by larger group size, then
    by lowest ``group_id``.
    """
    memberships = materialize(get_memberships(facts), "memberships")
    niches = materialize(_assign_niches(_profiles(facts, memberships)), "niches")
    ranking = materialize(_rank_groups_by_niche(niches), "niche-ranking")
    interests = materialize(_compute_member_interests(memberships, niches), "interests")

    positions = explode(sequence(lit(1), col("joined") + top_n)).alias("position")
    candidate_positions = interests.select("member_id", "niche", "interest", positions)
    candidates = skew_safe_join(
        candidate_positions, ranking, ["niche", "position"]
    ).select(
        "member_id",
        "group_id",
        "members",
        (col("interest") * col("share")).alias("score"),
    )

    def select_top_groups(df: DataFrame) -> DataFrame:
        # A null score marks a group that the member has already joined.
        scored = df.groupBy("member_id", "group_id").agg(
            F.max("score").alias("score"),
            F.max("members").alias("members"),
            bool_or(isnull("score")).alias("joined"),
        )
        order_by = [desc("score"), desc("members"), "group_id"]
        return top_n_by_key(
            scored.filter(~col("joined")), ["member_id"], order_by, top_n
        )

    combined = candidates.unionByName(memberships, allowMissingColumns=True)
    recommendations = HotKeys.of(interests, ["member_id"]).group(
        combined, select_top_groups
    )
    return recommendations.select("member_id", "place", "group_id", "score")


def recommend_groups(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDER_CUTOFF
) -> DataFrame:
    """Recommend five new groups per member, using the RSVPs ingested before ``cutoff``."""
    facts = load_facts(spark, data_dir)
    return recommend(
        facts.filter(col("ingest_ts") < timestamp_literal(epoch_ms(cutoff)))
    )


def _profiles(facts: DataFrame, memberships: DataFrame) -> DataFrame:
    group_attributes = facts.select("group_id", "city", "group_topics", *ARRIVAL_ORDER)
    group_sizes = memberships.groupBy("group_id").agg(count("*").alias("members"))
    return group_sizes.join(
        last_by_key(group_attributes, ["group_id"]), "group_id"
    ).select(
        "group_id", "members", "city", distinct_topics("group_topics").alias("topics")
    )


def _assign_niches(groups: DataFrame) -> DataFrame:
    """Return one row per group and niche, with the interest ``points`` that a membership adds.

    A zero-weight fallback niche contains all groups and is used to pad short recommendation lists.
    """

    def build_niche(key: Column, weight: Column | float) -> Column:
        return struct(
            key.alias("niche"), ceil(lit(weight) * _POINTS_SCALE).alias("points")
        )

    def build_topic_niche(topic: Column) -> Column:
        return build_niche(
            xxhash64("city", lit(1), topic), TOPIC_WEIGHT / size("topics")
        )

    base_niches = array(
        build_niche(xxhash64("city"), 1.0), build_niche(xxhash64(lit(0)), 0.0)
    )
    return groups.select(
        "group_id",
        "members",
        inline(concat(base_niches, transform("topics", build_topic_niche))),
    )


def _rank_groups_by_niche(niches: DataFrame) -> DataFrame:
    """Return each group's ``position`` in a niche, largest first, and ``share`` of its members."""
    with_sort_key = niches.select(
        "niche", "group_id", "members", (-col("members")).alias("fewer")
    )
    totals = niches.groupBy("niche").agg(F.sum("members").alias("total"))
    with_totals = skew_safe_join(with_sort_key, totals, ["niche"])
    share = col("members") / col("total")
    return with_previous_values(with_totals, ["niche"], ["fewer", "group_id"]).select(
        "niche", "position", "group_id", "members", share.alias("share")
    )


def _compute_member_interests(memberships: DataFrame, niches: DataFrame) -> DataFrame:
    """Compute the ``interest`` and the number of groups ``joined`` per member and niche."""
    by_member_niche = skew_safe_join(memberships, niches, ["group_id"]).groupBy(
        "member_id", "niche"
    )
    return by_member_niche.agg(
        (F.sum("points") / _POINTS_SCALE).alias("interest"), count("*").alias("joined")
    )
