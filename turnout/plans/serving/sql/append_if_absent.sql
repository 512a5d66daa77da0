SELECT event_id, false AS inserted, * EXCLUDE (event_id) FROM (${flat_stored_events})
UNION ALL
SELECT event_id, true, * EXCLUDE (event_id) FROM (${build_events_by_id})
WHERE event_id NOT IN (SELECT event_id FROM stored_events)
