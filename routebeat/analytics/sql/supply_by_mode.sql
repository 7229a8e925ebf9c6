-- uses: fct_route_day, listed_routes
WITH months AS (
    SELECT
        year(data)::int AS ano, month(data)::int AS mes, coalesce(modo, 'unknown') AS modo,
        count(DISTINCT feed_id) AS n_feeds, count(DISTINCT [feed_id::varchar, route_id]) AS n_linhas,
        sum(n_viagens)::bigint AS total_viagens, avg(headway_med_min) AS headway_med_min
    FROM fct_route_day
    LEFT JOIN listed_routes USING (feed_id, route_id)
    GROUP BY ALL
)
SELECT *, total_viagens / nullif(sum(total_viagens) OVER (PARTITION BY ano, mes), 0) AS share FROM months
