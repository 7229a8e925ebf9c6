-- uses: fct_route_day
SELECT
    feed_id, route_id, data, (row_number() OVER (PARTITION BY feed_id, route_id ORDER BY data))::int AS day_no,
    n_viagens, headway_med_min
FROM fct_route_day
WHERE route_id IS NOT NULL AND data BETWEEN '2025-10-01' AND '2026-04-30'
