"""Test that approximate aggregations match exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, timestamp_millis, when

from tests.builders import activity_row, create_dataframe, parse_epoch_ms
from tests.compare import read_archived_facts, run_sql
from turnout.functions.clock import HOUR_MS
from turnout.plans.audits.delivery import approx_ingest_lag, compute_hourly_lag
from turnout.plans.insights import estimates
from turnout.schemas import ACTIVITY_SCHEMA


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_by_country(spark, data_dir):
    ids_by_country = defaultdict(list)
    for fact in read_archived_facts(data_dir):
        ids = fact.member_id, fact.event_id or None, fact.group_id
        ids_by_country[fact.country or None].append(ids)
    result = estimates.approx_reach_by_country(spark, data_dir).collect()
    assert {row.country: row[1:] for row in result} == {
        country: (len(rows), *map(_approx_distinct_count, zip(*rows)))
        for country, rows in ids_by_country.items()
    }


def test_approx_rolling_events(spark, data_dir):
    ids_by_window = defaultdict(list)
    sql = "SELECT event_id, country, ingest_ms FROM staged_activity WHERE ingest_ms IS NOT NULL"
    for event_id, country, ingest_ms in run_sql(f"{sql} AND event_id <> ''", data_dir)[
        1
    ]:
        for hour_offset in range(1, 7):
            ids_by_window[
                (ingest_ms // HOUR_MS + hour_offset) * HOUR_MS, country or None
            ].append(event_id)
    result = estimates.approx_rolling_events(spark, data_dir).collect()
    expected = {
        key: (len(ids), _approx_distinct_count(ids))
        for key, ids in ids_by_window.items()
    }
    assert {row[:2]: row[2:] for row in result} == expected


def test_merges_summaries_across_runs(spark, tmp_path):
    for event_ids in (["a", "b"], ["b", "c"]):
        rows = [activity_row("08:30", event_id=event_id) for event_id in event_ids]
        estimates.upsert_hourly_summaries(
            create_dataframe(spark, rows, ACTIVITY_SCHEMA), str(tmp_path)
        )
    windows_df = estimates.estimate_rolling_events(spark, str(tmp_path), hours=1)
    assert windows_df.collect() == [(parse_epoch_ms("09:00"), "us", 4, 3)]


def test_summary_upsert_is_idempotent_per_run(spark, tmp_path):
    activity_df = create_dataframe(spark, [activity_row("08:30")], ACTIVITY_SCHEMA)
    for run_id, expected_count in (
        (None, 1),
        (None, 1),
        ("another", 2),
        ("another", 2),
    ):
        estimates.upsert_hourly_summaries(activity_df, str(tmp_path), run_id)
        windows_df = estimates.estimate_rolling_events(spark, str(tmp_path), hours=1)
        assert windows_df.collect() == [
            (parse_epoch_ms("09:00"), "us", expected_count, 1)
        ]


def test_approx_heavy_topics(spark, data_dir):
    topic_counts = Counter(
        (fact.country, topic)
        for fact in read_archived_facts(data_dir)
        for topic in fact.group_topics or []
        if fact.country and topic
    )
    _assert_heavy_hitters(
        estimates.approx_heavy_topics(spark, data_dir).collect(), topic_counts
    )


def test_approx_ingest_lag(spark, data_dir):
    lags_by_hour = defaultdict(list)
    for fact in read_archived_facts(data_dir):
        if fact.mtime is not None:
            lags_by_hour[fact.ingest_ms // HOUR_MS * HOUR_MS].append(
                fact.ingest_ms - fact.mtime
            )
    result = approx_ingest_lag(spark, data_dir).collect()
    assert sorted(row.hour_ms for row in result) == sorted(lags_by_hour)
    for row in result:
        _assert_lag_percentiles(row, lags_by_hour[row.hour_ms])


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    num_rows, row_id = 200_000, col("id")
    topic = when(row_id % 50 == 0, "heavy").when(row_id % 101 == 1, "light")
    facts_df = spark.range(num_rows).select(
        lit("us").alias("country"),
        row_id.alias("member_id"),
        (row_id % 70_000).cast("string").alias("event_id"),
        lit(None).cast("long").alias("group_id"),
        array(topic.otherwise(row_id.cast("string"))).alias("group_topics"),
        timestamp_millis(lit(0)).alias("ingest_ts"),
        (-row_id * row_id).alias("mtime"),
    )
    expected_reach = (
        "us",
        num_rows,
        _approx_distinct_count(range(num_rows)),
        _approx_distinct_count(range(70_000)),
        0,
    )
    assert estimates.estimate_reach(facts_df).collect() == [expected_reach]
    topic_counts = Counter(
        ("us", row[0][0]) for row in facts_df.select("group_topics").collect()
    )
    _assert_heavy_hitters(
        estimates.estimate_heavy_topics(facts_df).collect(), topic_counts
    )
    _assert_lag_percentiles(
        compute_hourly_lag(facts_df).first(), [i * i for i in range(num_rows)]
    )


def _approx_distinct_count(ids):
    count = len(set(ids) - {None})
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def _assert_heavy_hitters(rows, topic_counts):
    country_totals = Counter(country for country, _ in topic_counts.elements())
    for country, topic, n, total in rows:
        assert total == country_totals[country]
        assert (
            topic_counts[country, topic]
            >= 0.01 * total
            >= abs(n - topic_counts[country, topic])
        )
    heavy_hitters = {
        key for key, n in topic_counts.items() if n >= 0.02 * country_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in rows}


def _assert_lag_percentiles(row, lags):
    lags = sorted(lags)
    late_count = sum(lag > HOUR_MS for lag in lags)
    assert (row.n, row.late, row.max_ms) == (len(lags), late_count, lags[-1])
    for quantile, estimate in (
        (0.5, row.p50_ms),
        (0.9, row.p90_ms),
        (0.99, row.p99_ms),
    ):
        min_rank = math.floor((quantile - 0.005) * row.n)
        max_rank = math.ceil((quantile + 0.005) * row.n)
        assert estimate in lags[max(min_rank, 1) - 1 : max_rank]
