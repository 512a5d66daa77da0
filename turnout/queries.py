"""Registry of named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from turnout.models.declines import predict_declines
from turnout.models.families import top_family_by_country, topic_families
from turnout.models.forecasts import forecast_event_rsvps, forecast_hourly_activity
from turnout.models.recommend import recommend_groups
from turnout.models.segments import cluster_groups_by_topics
from turnout.models.topic_suggestions import suggest_missing_topics
from turnout.plans.audits.coverage import report_coverage_audit
from turnout.plans.audits.delivery import (
    approx_ingest_lag,
    feed_outages,
    log_offset_audit,
)
from turnout.plans.audits.fields import record_field_profile
from turnout.plans.audits.serving import (
    ambiguous_city_names,
    event_lookup_at_request_time,
    lookup_miss_rates,
    serving_table_consistency,
)
from turnout.plans.audits.spelling import lookup_near_misses, topic_spelling_variants
from turnout.plans.ingest.activity import backfill_activity_table, convert_activity_csv
from turnout.plans.ingest.archive import decode_log, replay_archive_to_log
from turnout.plans.ingest.facts import event_facts
from turnout.plans.ingest.places import activity_with_country_names
from turnout.plans.insights.estimates import (
    approx_heavy_topics,
    approx_reach_by_country,
    approx_rolling_events,
)
from turnout.plans.insights.history import (
    current_rsvps,
    event_reschedules,
    group_history,
)
from turnout.plans.insights.networks import (
    group_audience_overlap,
    group_communities,
    group_influence,
    venue_sites,
)
from turnout.plans.insights.topics import (
    frequent_topic_sets,
    related_topics,
    similar_groups,
    topic_counts,
    trending_topics,
)
from turnout.plans.insights.volume import (
    activity_rollup,
    activity_spikes,
    member_retention,
    top_upcoming_events,
)
from turnout.plans.reports.documents import backfill_report_documents, run_reports
from turnout.plans.reports.hourly_counts import refresh_hourly_counts
from turnout.plans.reports.new_events import (
    new_events_by_country,
    posting_groups_by_state,
    run_new_event_reports,
    top_event_topic_by_country,
)
from turnout.plans.reports.rolling import (
    rolling_activity_by_country,
    rolling_top_topic_by_country,
    rolling_us_groups_by_state,
)
from turnout.plans.reports.single import (
    activity_by_country,
    top_topic_by_country,
    us_groups_by_state,
)
from turnout.plans.reports.stored import read_stored_reports, unreadable_report_files
from turnout.plans.serving.builds import (
    append_if_absent,
    build_cities_by_country,
    build_events_by_group,
    build_events_by_id,
    build_groups_by_city,
    rejected_rows,
    upsert_latest_events,
)
from turnout.plans.serving.lookups import (
    all_countries,
    cities_by_country,
    event_by_id,
    events_by_group,
    groups_by_city,
)
from turnout.plans.serving.repair import repair_serving_tables
from turnout.streaming.end_to_end import feed_to_event_lookups, feed_to_reports
from turnout.streaming.first_seen import stream_drop_resent_rsvps, stream_new_events
from turnout.streaming.headcounts import stream_event_headcounts
from turnout.streaming.ingest import publish_feed_to_log, stage_activity_csv
from turnout.streaming.reports import (
    stream_activity_by_country,
    stream_event_bursts,
    stream_top_topic_by_country,
    stream_us_groups_by_state,
)
from turnout.streaming.serving import load_serving_tables, rebuild_serving_tables

QUERIES = {
    query.__name__: query
    for query in (
        # Ingest: from the raw feed to the log, the archive and activity rows.
        publish_feed_to_log,
        stage_activity_csv,
        feed_to_reports,
        feed_to_event_lookups,
        decode_log,
        replay_archive_to_log,
        event_facts,
        backfill_activity_table,
        convert_activity_csv,
        activity_with_country_names,
        # Serving tables, in which the first RSVP for a key wins.
        load_serving_tables,
        rebuild_serving_tables,
        build_cities_by_country,
        build_events_by_id,
        build_groups_by_city,
        build_events_by_group,
        append_if_absent,
        upsert_latest_events,
        rejected_rows,
        repair_serving_tables,
        # The five lookups against the serving tables.
        all_countries,
        cities_by_country,
        event_by_id,
        groups_by_city,
        events_by_group,
        # The three reports: point-in-time, rolling hourly, streaming, and over new events.
        activity_by_country,
        us_groups_by_state,
        top_topic_by_country,
        rolling_activity_by_country,
        rolling_us_groups_by_state,
        rolling_top_topic_by_country,
        stream_activity_by_country,
        stream_us_groups_by_state,
        stream_top_topic_by_country,
        new_events_by_country,
        posting_groups_by_state,
        top_event_topic_by_country,
        # Writing and reading precomputed reports.
        run_reports,
        run_new_event_reports,
        backfill_report_documents,
        read_stored_reports,
        unreadable_report_files,
        refresh_hourly_counts,
        # Stateful streaming queries.
        stream_new_events,
        stream_drop_resent_rsvps,
        stream_event_headcounts,
        stream_event_bursts,
        # Audits of the log, the reports and the lookups.
        log_offset_audit,
        feed_outages,
        approx_ingest_lag,
        record_field_profile,
        report_coverage_audit,
        serving_table_consistency,
        lookup_miss_rates,
        lookup_near_misses,
        event_lookup_at_request_time,
        ambiguous_city_names,
        topic_spelling_variants,
        # Analyses of RSVPs, locations, topics, groups and venues.
        current_rsvps,
        group_history,
        event_reschedules,
        activity_rollup,
        activity_spikes,
        member_retention,
        top_upcoming_events,
        topic_counts,
        trending_topics,
        related_topics,
        frequent_topic_sets,
        similar_groups,
        group_audience_overlap,
        group_communities,
        group_influence,
        venue_sites,
        # Approximate aggregations using fixed-size sketches.
        approx_reach_by_country,
        approx_rolling_events,
        approx_heavy_topics,
        # Models trained on the archive.
        predict_declines,
        forecast_event_rsvps,
        forecast_hourly_activity,
        recommend_groups,
        cluster_groups_by_topics,
        topic_families,
        top_family_by_country,
        suggest_missing_topics,
    )
}
