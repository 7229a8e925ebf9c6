-- uses: fct_route_day, dim_weather
SELECT
    feed_id, route_id, data, n_viagens, iso_dia_semana, month(data)::int AS mes,
    if(iso_dia_semana > 5, 1, 0) AS fim_de_semana, ifnull(precipitacao_total_mm, 0) AS precipitacao_total_mm,
    ifnull(temperatura_media_c, 20) AS temperatura_media_c, if(choveu, 1, 0) AS choveu
FROM fct_route_day
LEFT JOIN feeds USING (feed_id)
LEFT JOIN dim_weather USING (estacao, data)
