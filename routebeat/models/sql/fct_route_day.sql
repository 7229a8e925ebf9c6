-- uses: int_route_day
SELECT
    feed_id, route_id, data, viagem_dia_sk, iso_dia_semana, round(n_viagens::decimal(38, 6))::bigint AS n_viagens,
    headway_med_secs / 60 AS headway_med_min, paradas_por_viagem_med, n_padroes
FROM int_route_day
