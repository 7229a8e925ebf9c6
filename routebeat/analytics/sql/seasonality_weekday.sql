-- uses: fct_route_day
SELECT
    feed_id, iso_dia_semana, dayname(data) AS dia_semana,
    ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'][iso_dia_semana] AS dia,
    if(iso_dia_semana <= 5, 'Dia útil', 'Fim de semana') AS tipo_dia,
    round((sum(n_viagens) / count(DISTINCT data))::decimal(38, 6), 1)::double AS media_viagens_dia
FROM fct_route_day
GROUP BY ALL
