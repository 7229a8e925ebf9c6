-- uses: mart_supply_daily, route_directory, fct_route_day
SELECT *
FROM (
    SELECT feed_id, route_short_name, data, n_viagens AS viagens, headway_med_min
    FROM route_directory
    JOIN fct_route_day USING (feed_id, route_id)
    UNION ALL BY NAME
    SELECT
        feed_id, data, total_viagens AS viagens, headway_med_min, n_linhas_ativas, precipitacao_total_mm,
        temperatura_media_c, choveu
    FROM mart_supply_daily
)
WHERE data BETWEEN DATE '2026-01-20' AND DATE '2026-02-20'
