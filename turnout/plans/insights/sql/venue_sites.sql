WITH nodes AS MATERIALIZED (
    SELECT venue_id AS node, radians(lat) AS phi, radians(lon) AS theta
    FROM (${archive_facts})
    WHERE venue_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
      AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (
        PARTITION BY venue_id ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) = 1
),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM nodes AS p JOIN nodes AS q ON q.phi BETWEEN p.phi - 1e-5 AND p.phi + 1e-5
    WHERE 2 * 6371000 * asin(least(1, sqrt(pow(sin((q.phi - p.phi) / 2), 2)
        + cos(p.phi) * cos(q.phi) * pow(sin((q.theta - p.theta) / 2), 2)))) <= 50
)
SELECT node AS venue_id, component AS site_id, size AS site_size FROM (${least_reachable})
