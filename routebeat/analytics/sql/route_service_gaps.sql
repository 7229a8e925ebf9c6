-- uses: listed_routes, window_days, fct_route_day
WITH route_days AS (
    SELECT feed_id, route_id, unnest((SELECT list(data) FROM window_days)) AS data FROM listed_routes
),
unserved AS (
    SELECT *, data - (row_number() OVER (PARTITION BY feed_id, route_id ORDER BY data))::int AS gap
    FROM route_days
    ANTI JOIN (SELECT * FROM fct_route_day WHERE n_viagens > 0) USING (feed_id, route_id, data)
),
gaps AS (SELECT feed_id, route_id, gap, min(data) AS gap_start, count(*) AS n_days FROM unserved GROUP BY ALL)
SELECT
    feed_id, route_id, (365 - coalesce(sum(n_days), 0))::int AS served_days, count(gap)::int AS n_gaps,
    coalesce(max(n_days), 0)::int AS longest_gap_days,
    first(gap_start ORDER BY n_days DESC, gap_start) AS longest_gap_start
FROM listed_routes
LEFT JOIN gaps USING (feed_id, route_id)
GROUP BY feed_id, route_id
