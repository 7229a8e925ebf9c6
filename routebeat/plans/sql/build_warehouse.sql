-- uses: dq_report, fct_route_day
WITH verdicts AS (
    SELECT feed_id, sum(failures)::bigint AS n_failures, sum(failures) = 0 AS published FROM dq_report GROUP BY feed_id
),
stops AS (SELECT feed_id, true AS published, count(*) AS n FROM gtfs_stops GROUP BY feed_id),
routes AS (SELECT feed_id, true AS published, count(*) AS n FROM gtfs_routes GROUP BY feed_id),
fact AS (
    SELECT
        feed_id, true AS published, count(*) AS n, count(DISTINCT data) AS n_dates,
        count(DISTINCT [route_id]) AS n_running, sum(n_viagens)::bigint AS departures
    FROM fct_route_day
    GROUP BY feed_id
)
SELECT
    verdicts.*, coalesce(stops.n, 0) AS n_stops, coalesce(routes.n, 0) AS n_routes, coalesce(fact.n, 0) AS n_fact_rows,
    coalesce(n_dates, 0) AS n_daily_rows, coalesce(n_running, 0) AS n_route_rows,
    coalesce(departures, 0) AS total_viagens
FROM verdicts
LEFT JOIN stops USING (feed_id, published)
LEFT JOIN routes USING (feed_id, published)
LEFT JOIN fact USING (feed_id, published)
