-- uses: mart_supply_daily
WITH supply AS (
    SELECT
        feed_id,
        round((avg(total_viagens) FILTER (NOT fim_de_semana))::decimal(38, 6))::double AS oferta_util,
        round((avg(total_viagens) FILTER (fim_de_semana))::decimal(38, 6))::double AS oferta_fim_semana,
        round(avg(headway_med_min)::decimal(38, 6), 1)::double AS headway_med_min,
        min(data) AS data_inicio,
        max(data) AS data_fim
    FROM mart_supply_daily
    GROUP BY feed_id
)
SELECT feed_id, coalesce(n_routes, 0) AS n_linhas, coalesce(n_stops, 0) AS n_paradas, supply.* EXCLUDE (feed_id)
FROM supply
FULL JOIN (SELECT feed_id, count(*) AS n_routes FROM gtfs_routes GROUP BY feed_id) USING (feed_id)
FULL JOIN (SELECT feed_id, count(*) AS n_stops FROM gtfs_stops GROUP BY feed_id) USING (feed_id)
