"""Test physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from tests.builders import create_facts_df
from tests.morning import RSVPS, RUN_AT
from turnout.plans.ingest.activity import backfill_activity
from turnout.plans.ingest.facts import parse_valid_facts
from turnout.plans.reports.definitions import ACTIVITY_REPORT
from turnout.plans.reports.single import build_report_as_of
from turnout.plans.serving.lookups import LOOKUPS, run_lookup
from turnout.plans.serving.tables import (
    EVENTS_BY_GROUP,
    ServingStore,
    build_archive_candidates,
)
from turnout.queries import QUERIES
from turnout.sources.activity import (
    read_activity_csv,
    read_partitioned_activity,
    write_activity_csv,
)
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize
from turnout.sources.tables import UpsertTable


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("activity_by_country", "GreaterThan(ingest_ms,"),
        ("us_groups_by_state", "EqualTo(country,us)"),
        ("top_topic_by_country", "LessThan(ingest_ms,"),
        ("trending_topics", "GreaterThan(ingest_ms,"),
        ("report_coverage_audit", "GreaterThanOrEqual(ingest_ts,"),
        ("new_events_by_country", "GreaterThanOrEqual(ingest_ts,"),
        ("event_by_id", "EqualTo(route,event_by_id)"),
    ],
)
def test_filters_are_pushed_down(spark, sample, plan_of, name, pushed):
    assert pushed in " ".join(
        re.findall("PushedFilters.*", plan_of(QUERIES[name](spark, sample)))
    )


@pytest.mark.parametrize("route", LOOKUPS)
def test_lookup_filter_is_pushed_down(spark, sample, plan_of, route):
    lookup = LOOKUPS[route]
    result_df = lookup.find(load(spark, sample, lookup.table.stored_as), "7")
    assert f"EqualTo({lookup.key},7)" in plan_of(result_df)


def test_unused_nested_fields_are_pruned(spark, sample, plan_of):
    (schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(QUERIES["member_retention"](spark, sample))
    )
    assert schema == "struct<ingest_ts:timestamp,member:struct<member_id:bigint>>"


def test_report_prunes_date_partitions(spark, tmp_path, plan_of):
    backfill_activity(create_facts_df(spark, RSVPS), str(tmp_path))
    report_df = build_report_as_of(
        ACTIVITY_REPORT, read_partitioned_activity(spark, str(tmp_path)), RUN_AT
    )
    assert re.search(
        r"PartitionFilters.*ingest_date#\d+ >= 2024-01-01", plan_of(report_df)
    )


def test_report_on_staged_csv_prunes_date_partitions(spark, sample, tmp_path, plan_of):
    write_activity_csv(
        load(spark, sample, "staged_activity"), str(tmp_path / "csv"), by_day=True
    )
    report_df = build_report_as_of(
        ACTIVITY_REPORT, read_activity_csv(spark, str(tmp_path / "csv")), RUN_AT
    )
    assert re.search(
        r"PartitionFilters.*ingest_date#\d+ >= 2024-01-01", plan_of(report_df)
    )


def test_lookup_filter_is_pushed_down_after_multiple_writes(spark, tmp_path, plan_of):
    store = ServingStore(spark, str(tmp_path))
    for _ in range(2):
        store.insert(
            build_archive_candidates(create_facts_df(spark, RSVPS)), [EVENTS_BY_GROUP]
        )
    assert "EqualTo(group_id,2)" in plan_of(run_lookup(store, "events_by_group", 2))


def test_filters_on_parsed_fields_do_not_reparse_json(spark, sample, plan_of):
    facts_df = parse_valid_facts(load(spark, sample, "rsvp_log"), "event_id", "country")
    plan = plan_of(facts_df.filter("event_id <> '' AND country = 'us'"))
    assert "from_json" in plan
    assert not re.search("Condition.*from_json", plan)


@pytest.mark.parametrize(
    "name",
    [
        "activity_with_country_names",
        "events_by_group",
        "groups_by_city",
        "serving_table_consistency",
    ],
)
def test_table_too_large_to_broadcast_uses_salted_join(
    spark, sample, as_if_large, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample))
    assert re.search(r"hashpartitioning\(.*_salt", plan)
    assert all(
        "_pieces" in broadcast_input
        for broadcast_input in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )


def test_join_is_eliminated_for_table_without_commits(spark, tmp_path, plan_of):
    batch_df = spark.range(5)
    stored_df = UpsertTable(
        spark, str(tmp_path), batch_df.schema, ["id"]
    ).read_matching(batch_df)
    assert "Join" not in plan_of(batch_df.join(stored_df, "id", "left"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 1, 1, 1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path
