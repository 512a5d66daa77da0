-- For each of `nodes`, the least node that it reaches along `links`, which go both ways.
WITH RECURSIVE reached(node, origin) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node WHERE b > origin
)
SELECT node, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
FROM reached
GROUP BY node
