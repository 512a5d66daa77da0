WITH stored_keys AS (
    SELECT route, spelling, ${loose_spelling} AS loose, count(*) AS size
    FROM (
        SELECT 'all_cities_by_country' AS route, country AS spelling FROM stored_cities
        UNION ALL SELECT 'event_by_id', event_id FROM stored_events
        UNION ALL SELECT 'groups_by_city', city FROM stored_city_groups
    )
    GROUP BY route, spelling
),
missed AS (
    SELECT route, spelling AS argument, ${loose_spelling} AS loose, count(*) AS requests
    FROM (SELECT route, text_arg AS spelling FROM lookup_requests)
    ANTI JOIN stored_keys USING (route, spelling)
    GROUP BY route, spelling
)
SELECT route, argument, requests, count(*) AS close_keys,
       first(spelling ORDER BY size DESC, spelling DESC) AS suggestion
FROM missed JOIN stored_keys USING (route, loose)
GROUP BY route, argument, requests
