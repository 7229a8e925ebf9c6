-- uses: route_directory
SELECT DISTINCT
    scenario_id, feed_id, route_id, coalesce(oferta_tipica, 0) AS n_viagens, iso_dia_semana, mes,
    if(iso_dia_semana >= 6, 1, 0) AS fim_de_semana,
    if(isfinite(precipitacao), precipitacao, 0) AS precipitacao_total_mm,
    if(isfinite(temperatura), temperatura, 20) AS temperatura_media_c,
    if(precipitacao_total_mm > 0, 1, 0) AS choveu
FROM demand_scenarios
LEFT JOIN route_directory USING (feed_id, route_short_name)
