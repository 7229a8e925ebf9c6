-- uses: fct_route_day, dim_time, dim_weather
WITH days AS (
    SELECT
        feed_id, data, sum(n_viagens)::bigint AS total_viagens, count(route_id) AS n_linhas_ativas,
        round(avg(headway_med_min)::decimal(38, 6), 2)::double AS headway_med_min
    FROM fct_route_day
    GROUP BY feed_id, data
)
SELECT
    feed_id, data, ano, mes, iso_dia_semana, dia_semana, fim_de_semana, total_viagens, n_linhas_ativas,
    headway_med_min, precipitacao_total_mm, temperatura_media_c, choveu
FROM days
JOIN dim_time USING (data)
LEFT JOIN feeds USING (feed_id)
LEFT JOIN dim_weather USING (estacao, data)
