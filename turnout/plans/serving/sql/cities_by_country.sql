WITH asked AS (
    SELECT text_arg AS country, count(*) AS requests
    FROM lookup_requests WHERE route = 'all_cities_by_country' GROUP BY text_arg
)
SELECT DISTINCT country, city, requests FROM stored_cities JOIN asked USING (country)
