-- uses: fct_route_day, dim_weather
SELECT
    feed_id, data, total_viagens, coalesce(horas_observadas, 0) AS n_readings, precipitacao_total_mm,
    temperatura_media_c, choveu
FROM (SELECT feed_id, data, sum(n_viagens)::bigint AS total_viagens FROM fct_route_day GROUP BY ALL)
LEFT JOIN feeds USING (feed_id)
LEFT JOIN dim_weather USING (estacao, data)
