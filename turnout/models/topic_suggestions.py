"""Topic suggestions based on the names of a group and its events.

Groups without topics are missing from the reports. Names correlate with topics, so the model is a
word-topic co-occurrence table, trained and applied with joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
)

from turnout.operators.keyed import last_by_key
from turnout.operators.skew import HotKeys, skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.insights.topics import get_current_topics, count_groups_by_topic
from turnout.sources.scratch import materialize

# One in five groups with topics is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def tokenize_names(facts: DataFrame) -> DataFrame:
    """Return one row per ``group_id`` and distinct ``word`` in its group and event names."""
    name_col = explode(array("group_name", "event_name")).alias("name")
    names = (
        facts.filter(col("group_id").isNotNull())
        .select("group_id", name_col)
        .distinct()
    )
    return _explode_words(names, "name").select("group_id", "word").distinct()


def learn_word_topics(words: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the ``share`` of each ``word``'s groups that list each co-occurring topic.

    A topic's own name counts as an extra training example. The denominator is smoothed by adding
    one, so that rare words do not produce overconfident estimates.
    """
    topic_names = train_df.select(explode("topics").alias("topic")).distinct()
    examples = (
        skew_safe_join(words, train_df, ["group_id"])
        .select("word", "topics")
        .union(_explode_words(topic_names, "topic").select("word", array("topic")))
    )
    by_word_topic = examples.select("word", explode("topics").alias("topic")).groupBy(
        "word", "topic"
    )
    word_counts = examples.groupBy("word").agg(count("*").alias("uses"))
    cooccurrences = skew_safe_join(
        materialize(by_word_topic.count(), "word-topic-counts"), word_counts, ["word"]
    )
    share = col("count") / (col("uses") + 1)
    return cooccurrences.select("word", "topic", share.alias("share"))


def get_candidate_votes(words: DataFrame, model: DataFrame) -> DataFrame:
    """Return, per ``group_id``, each word's ``vote`` for every ``topic`` that could rank first.

    ``model`` has one non-negative integer ``vote`` per ``word`` and ``topic``. Common words vote
    for nearly every topic, so they are joined only to the group's candidate topics. For a word with
    no more topics than there are candidates, reading all its votes is cheaper. Non-candidate topics
    may therefore get partial totals, but could not rank first even with all their votes.
    """
    word_stats = model.groupBy("word").agg(
        F.max("vote").alias("top_vote"),
        max_by("topic", struct("vote", "topic")).alias("favourite"),
        count("*").alias("topic_count"),
    )
    group_words = materialize(
        skew_safe_join(words, word_stats, ["word"]), "voting-words"
    )
    candidates = materialize(
        _find_candidate_topics(group_words, model), "contending-topics"
    )
    candidate_counts = candidates.groupBy("group_id").agg(
        count("*").alias("contender_count")
    )
    with_counts = skew_safe_join(
        group_words.select("group_id", "word", "topic_count"),
        candidate_counts,
        ["group_id"],
    )

    is_common = col("topic_count") > col("contender_count")
    common, rare = (
        with_counts.filter(condition).select(*words.columns)
        for condition in (is_common, ~is_common)
    )
    # A sort-merge join keeps a group's rows together, allowing partial aggregation before a shuffle.
    lookup_keys = HotKeys.of(group_words, ["group_id"]).join(
        common, candidates, hint="merge"
    )
    common_votes = skew_safe_join(lookup_keys, model, ["word", "topic"])
    return common_votes.unionByName(skew_safe_join(rare, model, ["word"])).drop("word")


def suggest_topics(facts: DataFrame) -> DataFrame:
    """Predict a ``topic`` for each unlabelled or held-out group; ``hit`` evaluates the latter."""
    groups = materialize(get_current_topics(facts), "group-topics")
    words = materialize(tokenize_names(facts), "group-words")
    has_topics = size("topics") > 0
    is_training = has_topics & (col("group_id") % HOLDOUT_MODULUS != 0)
    train_df = groups.filter(is_training)
    inference_df = groups.filter(~is_training)

    # Squaring lets one distinctive word outweigh many common ones. Integer sums are order-independent.
    vote = ((col("share") ** 2).cast("decimal(20, 12)") * 10**12).cast("long")
    word_votes = learn_word_topics(words, train_df).select(
        "word", "topic", vote.alias("vote")
    )
    model = materialize(word_votes, "word-topics")
    inference_words = skew_safe_join(
        words, inference_df.select("group_id"), ["group_id"], "left_semi"
    )
    votes = get_candidate_votes(inference_words, model).groupBy("group_id", "topic")
    top_topics = last_by_key(
        votes.agg(F.sum("vote").alias("votes")), ["group_id"], ["votes", "topic"]
    )

    topic_counts = count_groups_by_topic(train_df)
    most_common_topic = topic_counts.agg(
        max_by("topic", struct("group_count", "topic"))
    ).scalar()
    suggestions = inference_df.join(top_topics, "group_id", "left").withColumn(
        "topic", coalesce("topic", most_common_topic)
    )
    hit = when(has_topics, array_contains("topics", col("topic")).eqNullSafe(True))
    return suggestions.select(
        "group_id", has_topics.alias("held_out"), "topic", hit.alias("hit")
    )


def suggest_missing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a topic for the archive's groups that have none, and evaluate on held-out groups."""
    return suggest_topics(load_facts(spark, data_dir))


def _find_candidate_topics(group_words: DataFrame, model: DataFrame) -> DataFrame:
    """Return, per ``group_id``, every ``topic`` with a vote at or above the group's threshold."""
    with_thresholds = skew_safe_join(
        group_words.drop("favourite", "topic_count"),
        _compute_vote_thresholds(group_words),
        ["group_id"],
    )
    buckets = explode(sequence(_vote_bucket("bar"), _vote_bucket("top_vote")))
    eligible_words = with_thresholds.filter(col("top_vote") >= col("bar")).withColumn(
        "band", buckets
    )
    votes = skew_safe_join(
        eligible_words, model.withColumn("band", _vote_bucket("vote")), ["word", "band"]
    )
    return (
        votes.filter(col("vote") >= col("bar")).select("group_id", "topic").distinct()
    )


def _compute_vote_thresholds(group_words: DataFrame) -> DataFrame:
    """Compute the pruning threshold ``bar`` for each ``group_id``.

    A topic whose votes are all below the threshold can neither win nor tie. Summing the words' top
    votes by topic gives a lower bound on the winning total. To reach it, a topic needs the k
    strongest words to supply that bound minus the weaker words' top votes, so one of them must
    supply at least 1/k of the difference. This holds for every k; the threshold is the maximum over
    the values of k that fall on vote bucket boundaries.
    """
    top_vote_sum = F.sum("top_vote").alias("votes")
    topic_totals = group_words.groupBy("group_id", "favourite").agg(top_vote_sum)
    lower_bounds = topic_totals.groupBy("group_id").agg(F.max("votes").alias("secured"))
    by_bucket = group_words.groupBy("group_id", _vote_bucket("top_vote").alias("band"))
    bucket_totals = by_bucket.agg(top_vote_sum, count("*").alias("words")).join(
        lower_bounds, "group_id"
    )

    group_window = Window.partitionBy("group_id")
    running_totals = bucket_totals.select(
        "group_id",
        "secured",
        (F.sum("votes").over(group_window.orderBy("band")) - col("votes")).alias(
            "weaker"
        ),
        F.sum("words").over(group_window.orderBy(desc("band"))).alias("k"),
    )
    return running_totals.groupBy("group_id").agg(
        F.max(expr("(secured - weaker) div k")).alias("bar")
    )


def _vote_bucket(vote_col: str) -> Column:
    """Return a vote's bit length, used as a join key to match high votes and skip low ones."""
    return length(F.bin(vote_col))


def _explode_words(df: DataFrame, text_col: str) -> DataFrame:
    words = regexp_extract_all(text_col, lit(r"[\p{L}\p{N}]+"), 0)
    return df.withColumn("word", explode(words)).withColumn("word", lower("word"))
