CASE WHEN group_topics IS NOT NULL
     THEN coalesce(list_aggregate(group_topics, 'string_agg', '|'), '') END
