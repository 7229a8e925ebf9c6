-- uses: fct_route_day
SELECT
    feed_id,
    route_id,
    count(*) AS dias_operados,
    round(avg(n_viagens)::decimal(38, 6), 1)::double AS media_viagens_dia,
    round((avg(n_viagens) FILTER (iso_dia_semana <= 5))::decimal(38, 6), 1)::double AS media_viagens_dia_util,
    round((avg(n_viagens) FILTER (iso_dia_semana > 5))::decimal(38, 6), 1)::double AS media_viagens_fim_semana,
    round(avg(headway_med_min)::decimal(38, 6), 1)::double AS headway_med_min,
    sum(n_viagens)::bigint AS total_viagens_periodo
FROM fct_route_day
GROUP BY feed_id, route_id
