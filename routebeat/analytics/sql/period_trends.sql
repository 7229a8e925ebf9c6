-- uses: mart_supply_daily, fct_route_day
WITH series AS (
    SELECT feed_id, route_id, data, n_viagens AS supply, headway_med_min AS wait
    FROM fct_route_day
    WHERE route_id IS NOT NULL
    UNION ALL
    SELECT feed_id, NULL, data, total_viagens, headway_med_min FROM mart_supply_daily
),
lists AS (
    SELECT feed_id, route_id, count(*) AS n, list(supply ORDER BY data) AS supply, list(wait ORDER BY data) AS wait
    FROM series
    WHERE data BETWEEN DATE '2025-10-01' AND DATE '2026-04-30'
    GROUP BY feed_id, route_id
),
figures AS (
    SELECT
        feed_id, route_id, n AS n_dias, list_avg(supply) AS oferta_media, list_avg(wait) AS headway_medio,
        list_avg(supply[n // 2 + 1:]) AS oferta_recente,
        if(n = 1, 0, oferta_recente - list_avg(supply[:n // 2])) AS oferta_delta,
        CASE
            WHEN n = 1 THEN 0
            WHEN n = list_count(wait) THEN list_avg(wait[n // 2 + 1:]) - list_avg(wait[:n // 2])
        END AS headway_delta
    FROM lists
)
SELECT feed_id, route_id, n_dias, round(COLUMNS('^(oferta_.*|headway_.*)')::decimal(38, 6), 2)::double AS "\1"
FROM figures
