"""Test that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql.functions import col, reverse, transform, when

from tests.builders import Rsvp, create_facts_df, create_dataframe, parse_epoch_ms
from tests.compare import (
    read_archived_facts,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.morning import RSVPS
from turnout.defaults import FORECAST_CUTOFF, RECOMMENDER_CUTOFF
from turnout.functions.clock import (
    DAY_MS,
    HOUR_MS,
    ReportWindow,
    epoch_ms,
    timestamp_literal,
)
from turnout.models.declines import predict_decline_probabilities, predict_declines
from turnout.models.families import (
    build_topic_families,
    get_top_families,
    topic_families,
)
from turnout.models.forecasts import (
    event_forecast,
    forecast_event_rsvps,
    forecast_hourly_activity,
    hourly_forecast,
)
from turnout.models.recommend import recommend, recommend_groups
from turnout.models.segments import cluster_groups_by_topics, segment_groups
from turnout.models.topic_suggestions import (
    get_candidate_votes,
    suggest_missing_topics,
    suggest_topics,
)
from turnout.plans.ingest.facts import load_facts
from turnout.plans.insights.topics import similar_groups
from turnout.statements import load_sql

CUTOFF_MS = epoch_ms(FORECAST_CUTOFF)
GROUPS_SCHEMA = "group_id long, topics array<string>"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Return the sample dataset, or the edge-case dataset with large-input code paths enabled."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, sample):
    """Return True only for the sample; the edge-case data is random and has no signal to learn."""
    return data_dir == sample


def test_predict_declines(spark, data_dir, learnable):
    responses = [fact for fact in _messages(data_dir) if fact.response in ("yes", "no")]
    result = predict_declines(spark, data_dir).toPandas()
    assert sorted(
        zip(result.log_partition, result.log_offset, result.declined)
    ) == sorted(
        (fact.log_partition, fact.log_offset, fact.response == "no")
        for fact in responses
        if fact.ingest_ms >= CUTOFF_MS
    )
    assert result.p_no.between(0, 1, inclusive="neither").all()

    def log_loss(p_no):
        return -np.log(np.where(result.declined, p_no, 1 - p_no)).mean()

    if learnable:
        base_rate = np.mean(
            [fact.response == "no" for fact in responses if fact.ingest_ms < CUTOFF_MS]
        )
        assert log_loss(result.p_no) < log_loss(base_rate)
        declined_scores = result.p_no[result.declined].to_numpy()
        accepted_scores = result.p_no[~result.declined].to_numpy()
        assert np.greater.outer(declined_scores, accepted_scores).mean() >= 0.6


def test_decline_model_has_no_label_leakage(spark, sample):
    facts_df = load_facts(spark, sample)
    is_held_out_decline = (col("ingest_ts") >= timestamp_literal(CUTOFF_MS)) & (
        col("response") == "no"
    )
    altered_df = facts_df.withColumn(
        "response", when(is_held_out_decline, "yes").otherwise(col("response"))
    )
    original_predictions_df, altered_predictions_df = (
        predict_decline_probabilities(df, FORECAST_CUTOFF)
        for df in (facts_df, altered_df)
    )
    assert_same_rows(
        collect_sorted_rows(original_predictions_df.drop("declined")),
        collect_sorted_rows(altered_predictions_df.drop("declined")),
    )


def test_decline_model_handles_training_data_without_declines(spark):
    rsvps = [Rsvp("2023-12-31 08:00"), Rsvp("08:00", member_id=None, response="no")]
    result_df = predict_decline_probabilities(
        create_facts_df(spark, rsvps), FORECAST_CUTOFF
    )
    assert collect_sorted_rows(result_df, "declined", "p_no") == [(True, 1 / 3)]


def test_event_forecast(spark, data_dir, learnable):
    daily_counts = defaultdict(Counter)
    for fact in _messages(data_dir):
        daily_counts[fact.event_id][(fact.ingest_ms - CUTOFF_MS) // DAY_MS] += 1
    result = forecast_event_rsvps(spark, data_dir).toPandas()
    assert sorted(zip(result.event_id, result.previous_day, result.actual)) == sorted(
        (event, counts[-1], counts[0])
        for event, counts in daily_counts.items()
        if event and min(counts) < 0
    )
    assert result.predicted.between(0, math.inf, inclusive="left").all()

    def msle(predicted):
        return ((np.log1p(predicted) - np.log1p(result.actual)) ** 2).mean()

    if learnable:
        constant_baseline = np.expm1(np.log1p(result.actual).mean())
        assert msle(result.predicted) < min(
            msle(result.previous_day), msle(constant_baseline)
        )


def test_event_forecast_trains_on_older_history(spark):
    # Only the old events show that a first RSVP is followed by four more on the next day.
    rsvps = [Rsvp("2023-12-31 12:00", "new", event_time=parse_epoch_ms("23:00"))]
    for event in "abc":
        timestamps = ["2023-12-10 12:00", *["2023-12-11 12:00"] * 4]
        rsvps += [
            Rsvp(ts, event, event_time=parse_epoch_ms("2023-12-11 23:00"))
            for ts in timestamps
        ]
    result_df = event_forecast(create_facts_df(spark, rsvps), FORECAST_CUTOFF)
    assert result_df.where("event_id = 'new'").first().predicted == pytest.approx(
        4, abs=0.1
    )


def test_hourly_forecast(spark, data_dir, learnable):
    facts = _messages(data_dir)
    hourly_counts = Counter(
        (fact.country, fact.ingest_ms // HOUR_MS * HOUR_MS) for fact in facts
    )
    train_counts = Counter(
        fact.country for fact in facts if fact.country and fact.ingest_ms < CUTOFF_MS
    )
    result = forecast_hourly_activity(spark, data_dir).toPandas()
    assert sorted(zip(result.country, result.hour_ms, result.actual)) == [
        (country, hour, hourly_counts[country, hour])
        for country in sorted(train_counts)
        for hour in range(CUTOFF_MS, CUTOFF_MS + DAY_MS, HOUR_MS)
    ]
    assert result.predicted.between(0, math.inf, inclusive="left").all()
    if learnable:
        mean_baseline = (
            result.country.map(train_counts)
            * HOUR_MS
            / (CUTOFF_MS - min(hour for _, hour in hourly_counts))
        )
        assert ((result.predicted - result.actual) ** 2).sum() < (
            (mean_baseline - result.actual) ** 2
        ).sum()


@pytest.mark.parametrize("forecast", [event_forecast, hourly_forecast])
def test_forecasts_have_no_future_data_leakage(spark, sample, forecast):
    facts_df = load_facts(spark, sample)
    train_df = facts_df.where(col("ingest_ts") < timestamp_literal(CUTOFF_MS))
    full_forecast_df, train_only_forecast_df = (
        forecast(df, FORECAST_CUTOFF).drop("actual") for df in (facts_df, train_df)
    )
    assert_same_rows(
        collect_sorted_rows(full_forecast_df),
        collect_sorted_rows(train_only_forecast_df),
    )


def test_recommendations(spark, data_dir, learnable):
    interactions = [fact for fact in _messages(data_dir) if fact.response == "yes"]
    interactions = [
        fact for fact in interactions if None not in (fact.member_id, fact.group_id)
    ]
    train_interactions = [
        fact for fact in interactions if fact.ingest_ms < epoch_ms(RECOMMENDER_CUTOFF)
    ]
    train_pairs = {(fact.member_id, fact.group_id) for fact in train_interactions}
    group_sizes = Counter(group for _, group in train_pairs)

    recommendations = defaultdict(list)
    for member, *entry in collect_sorted_rows(recommend_groups(spark, data_dir)):
        recommendations[member].append(entry)
    assert set(recommendations) == {member for member, _ in train_pairs}
    for member, entries in recommendations.items():
        ranks, groups, scores = zip(*entries)
        candidates = {
            group for group in group_sizes if (member, group) not in train_pairs
        }
        assert ranks == (1, 2, 3, 4, 5)[: len(candidates)]
        assert len(candidates.intersection(groups)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)

    if learnable:
        popular_groups = sorted(
            group_sizes, key=lambda group: (-group_sizes[group], group)
        )
        all_pairs = {
            (fact.member_id, fact.group_id)
            for fact in interactions
            if fact.member_id in recommendations
        }
        hits = baseline_hits = 0
        for member, group in all_pairs - train_pairs:
            hits += any(group == entry[1] for entry in recommendations[member])
            baseline_hits += group in islice(
                (g for g in popular_groups if (member, g) not in train_pairs), 5
            )
        assert hits > 2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    facts = sorted(
        _messages(data_dir), key=lambda f: (f.ingest_ts, f.log_partition, f.log_offset)
    )
    groups_by_member = defaultdict(set)
    topics = _load_topics(data_dir)
    for fact in facts:
        if fact.response == "yes" and None not in (fact.member_id, fact.group_id):
            groups_by_member[fact.member_id].add(fact.group_id)
    group_sizes = Counter(
        group for groups in groups_by_member.values() for group in groups
    )
    city_by_group = {fact.group_id: fact.city for fact in facts}
    features, feature_totals = {}, Counter()
    for group in group_sizes:
        group_topics = topics.get(group, ())
        features[group] = {
            (city_by_group[group], topic): math.ceil(3 / len(group_topics) * 1e6)
            for topic in group_topics
        }
        features[group][city_by_group[group], None] = 10**6
        feature_totals.update(dict.fromkeys(features[group], group_sizes[group]))

    expected = []
    for member, groups in groups_by_member.items():
        member_profile = sum((Counter(features[group]) for group in groups), Counter())
        scores = {
            group: max(
                member_profile[key] / 1e6 * (group_sizes[group] / feature_totals[key])
                for key in features[group]
            )
            for group in group_sizes.keys() - groups
        }
        top_groups = sorted(
            scores, key=lambda group: (-scores[group], -group_sizes[group], group)
        )[:5]
        expected += [
            (member, rank, group, scores[group])
            for rank, group in enumerate(top_groups, 1)
        ]
    assert_same_rows(
        collect_sorted_rows(recommend(load_facts(spark, data_dir))), expected
    )


def test_recommendations_fill_top_k_until_candidates_are_exhausted(spark, any_size):
    groups_by_member = {1: range(7), 2: range(4), 3: [6]}
    rsvps = [
        Rsvp(member_id=member, group_id=group, city=f"City {group // 2}", topics=None)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    result = collect_sorted_rows(
        recommend(create_facts_df(spark, rsvps * 2)), "member_id", "place", "group_id"
    )
    assert [group for member, _, group in result if member == 1] == []
    assert [group for member, _, group in result if member == 2] == [6, 4, 5]
    assert [group for member, _, group in result if member == 3] == [0, 1, 2, 3, 4]


def test_cluster_groups_by_topics(spark, data_dir):
    topics = _load_topics(data_dir)
    result = collect_sorted_rows(cluster_groups_by_topics(spark, data_dir))
    groups, segments, distances = map(np.array, zip(*result))
    assert list(groups) == sorted(topics)
    vocabulary = set().union(*topics.values())
    vectors = np.array(
        [[name in topics[group] for name in vocabulary] for group in groups]
    )
    vectors = vectors / np.sqrt(vectors.sum(axis=1, keepdims=True))

    def squared_distances_to_centroid(cluster_vectors):
        return ((vectors - cluster_vectors.mean(axis=0)) ** 2).sum(axis=1)

    distances_by_segment = {
        segment: squared_distances_to_centroid(vectors[segments == segment])
        for segment in set(segments)
    }
    assert set(distances_by_segment) <= set(range(20))
    assert len(distances_by_segment) >= min(
        18, len(set(map(frozenset, topics.values())))
    )
    assert distances == pytest.approx(
        [distances_by_segment[segment][i] for i, segment in enumerate(segments)]
    )
    assert (
        np.mean(distances <= np.min(list(distances_by_segment.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert distances.mean() <= 0.9 * squared_distances_to_centroid(vectors).mean()


def test_groups_with_equal_topics_share_a_segment(spark):
    groups_df = create_dataframe(
        spark, [(1, ["a", "b"]), (2, ["a", "b"])], GROUPS_SCHEMA
    )
    assert_same_rows(
        collect_sorted_rows(segment_groups(groups_df)), [(1, 0, 0.0), (2, 0, 0.0)]
    )


def test_similar_groups(spark, data_dir):
    topics = _load_topics(data_dir)
    neighbors = defaultdict(dict)
    for a, b in combinations(topics, 2):
        similarity = Fraction(len(topics[a] & topics[b]), len(topics[a] | topics[b]))
        if similarity >= Fraction(3, 5):
            neighbors[a][b] = neighbors[b][a] = float(similarity)
    result = collect_sorted_rows(similar_groups(spark, data_dir))
    assert all(neighbors[a][b] == similarity for a, b, similarity in result)
    expected_counts = {
        group: min(5, len(matches)) for group, matches in neighbors.items()
    }
    assert (
        Counter(row[0] for row in result)
        == Counter(row[0] for row in set(result))
        == expected_counts
    )


def test_topic_suggestions(spark, data_dir, learnable):
    topics = _load_topics(data_dir)
    train_groups = {group for group in topics if group % 5}
    train_topic_counts = Counter(
        topic for group in train_groups for topic in topics[group]
    )
    result = collect_sorted_rows(suggest_missing_topics(spark, data_dir))
    all_groups = {fact.group_id for fact in _messages(data_dir)} - {None}
    assert [row[0] for row in result] == sorted(all_groups - train_groups)
    for group, held_out, topic, hit in result:
        assert topic in train_topic_counts
        assert held_out == (group in topics)
        assert hit == (topic in topics[group] if held_out else None)
    if learnable:
        baseline_hits = Counter(
            name for group in topics.keys() - train_groups for name in topics[group]
        )
        assert sum(hit is True for *_, hit in result) > max(baseline_hits.values())


def test_topic_can_rank_first_overall_without_ranking_first_for_any_word(spark):
    words = ["ash", "birch", "cedar", "elm", "fir"]
    rsvps = [
        Rsvp(group_id=1000, group_name=" ".join(words), event_name=None, topics=None)
    ]
    for i, word in enumerate(words):
        word_topics = [f"t{i}x{j}" for j in range(8)]
        for group_id, topics in (
            (10 * i + 1, word_topics),
            (10 * i + 2, [*word_topics, "Trees"]),
        ):
            rsvps.append(
                Rsvp(group_id=group_id, group_name=word, event_name=None, topics=topics)
            )
    assert collect_sorted_rows(
        suggest_topics(create_facts_df(spark, rsvps)), "topic"
    ) == [("Trees",)]


def test_common_word_does_not_cause_join_explosion(spark, monkeypatch):
    rsvps, expected = [], []
    for i in range(200):
        names = {"group_name": f"Hobby{i} Club", "event_name": "Weekly meeting"}
        rsvps.append(Rsvp(group_id=5 * i + 1, topics=[f"Topic{i}"], **names))
        rsvps.append(Rsvp(group_id=5 * i + 2, topics=None, **names))
        expected.append((5 * i + 2, f"Topic{i}"))
    facts_df = create_facts_df(spark, rsvps)
    original_join = type(facts_df).join
    joined_dfs = []

    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(facts_df), "join", join_spy)
    assert (
        collect_sorted_rows(suggest_topics(facts_df), "group_id", "topic") == expected
    )
    assert max(df.count() for df in joined_dfs) < 10 * len(rsvps)


def test_candidate_pruning_preserves_top_topics(spark, any_size):
    rng = random.Random(0)
    # Low upper bounds produce ties and zero votes; high ones spread votes across many bands.
    upper_bounds = [0, 1, 3, 8] * 5 + [10**3, 10**11, 10**12, 10**12] * 5
    model = {}
    for word, upper_bound in enumerate(upper_bounds):
        topics = rng.sample(range(30), rng.choice([1, 3, 12, 30]))
        model[f"w{word}"] = {
            f"t{topic}": round(upper_bound * rng.random() ** 2) for topic in topics
        }
    vocabularies = [["w0", "w4", "unknown"], list(model)[:20], [*model, "unknown"]]
    group_words = [
        (group, word)
        for group, vocabulary in enumerate(vocabularies * 100)
        for word in rng.sample(vocabulary, rng.randint(1, len(vocabulary)))
    ]

    def get_top_topics(votes):
        totals_by_group = defaultdict(Counter)
        for group, topic, vote in votes:
            totals_by_group[group][topic] += vote
        return {
            group: {
                topic: total
                for topic, total in totals.items()
                if total == max(totals.values())
            }
            for group, totals in totals_by_group.items()
        }

    model_rows = [
        (word, *vote) for word, votes in model.items() for vote in votes.items()
    ]
    result_df = get_candidate_votes(
        create_dataframe(spark, group_words, "group_id long, word string"),
        create_dataframe(spark, model_rows, "word string, topic string, vote long"),
    )
    all_votes = [
        (group, *vote)
        for group, word in group_words
        for vote in model.get(word, {}).items()
    ]
    assert get_top_topics(
        collect_sorted_rows(result_df, "group_id", "topic", "vote")
    ) == get_top_topics(all_votes)


def test_topic_suggestions_have_no_label_leakage(spark, sample):
    facts_df = load_facts(spark, sample)
    reversed_names = transform("group_topics", lambda name: reverse(name))
    altered_topics = when(col("group_id") % 5 == 0, reversed_names).otherwise(
        col("group_topics")
    )
    original_suggestions_df, altered_suggestions_df = map(
        suggest_topics, (facts_df, facts_df.withColumn("group_topics", altered_topics))
    )
    assert collect_sorted_rows(
        original_suggestions_df.drop("hit")
    ) == collect_sorted_rows(altered_suggestions_df.drop("hit"))


def test_families_cover_all_topics_and_cluster_cooccurring_topics(
    spark, data_dir, learnable
):
    topics = _load_topics(data_dir)
    topic_counts = Counter(topic for names in topics.values() for topic in names)
    result = topic_families(spark, data_dir).collect()
    family_by_topic = {row.topic: row.family for row in result}
    family_sizes = Counter(family_by_topic.values())
    assert sorted((row.topic, row.group_count) for row in result) == sorted(
        topic_counts.items()
    )
    for row in result:
        assert (
            family_by_topic[row.family] == row.family
            and topic_counts[row.family] >= row.group_count
        )
        assert row.family_size == family_sizes[row.family] and 0 < row.affinity <= 1
    if learnable:
        same_family_rates = [
            np.mean(
                [
                    family_by_topic[a] == family_by_topic[b]
                    for a, b in combinations(names, 2)
                ]
            )
            for names in topics.values()
            if len(names) > 1
        ]
        assert np.mean(same_family_rates) > 0.6
        assert max(family_sizes.values()) < 0.15 * len(family_by_topic)


def test_common_topic_does_not_merge_families(spark):
    themes = [["chess", "go", "dice", "cards"], ["hike", "camp", "climb", "run"]]
    topic_lists = [
        [*subset, "social"] for theme in themes for subset in combinations(theme, 3)
    ] * 3
    topic_lists += [["social"]] * 24 + [["chess", "go", "shogi"]]
    families = defaultdict(set)
    for row in build_topic_families(
        create_dataframe(spark, enumerate(topic_lists), GROUPS_SCHEMA)
    ).collect():
        families[row.family].add(row.topic)
    assert sorted(families.values(), key=len) == [
        {"social"},
        {*themes[1]},
        {*themes[0], "shogi"},
    ]


def test_top_topic_family_per_country(spark):
    family_rows = [("Camping", "Outdoors"), ("Fitness", "Outdoors")]
    families_df = create_dataframe(spark, family_rows, "topic string, family string")
    result_df = get_top_families(
        create_facts_df(spark, RSVPS),
        families_df,
        ReportWindow(parse_epoch_ms("04:00"), parse_epoch_ms("10:00")),
    )
    expected = [
        ("ca", "Food, Wine", 1, 1.0),
        ("us", "Outdoors", 4, 4 / 6),
        ("xk", "art", 1, 0.5),
    ]
    assert collect_sorted_rows(result_df) == expected


def _messages(data_dir):
    facts_by_position = {
        (fact.log_partition, fact.log_offset): fact
        for fact in read_archived_facts(data_dir)
    }
    return list(facts_by_position.values())


def _load_topics(data_dir):
    topics = defaultdict(set)
    for group, topic in run_sql(load_sql("topic_listings"), data_dir)[1]:
        topics[group].add(topic)
    return dict(topics)
