-- uses: network_kpis, seasonality_weekday, top_supply_routes, worst_headway_routes, rain_aggregate, weather_supply_corr
WITH week AS (
    SELECT
        feed_id,
        arg_min(media_viagens_dia, iso_dia_semana) FILTER (iso_dia_semana <= 5) AS oferta_util,
        max(media_viagens_dia) FILTER (iso_dia_semana = 6) AS oferta_sabado,
        max(media_viagens_dia) FILTER (iso_dia_semana = 7) AS oferta_domingo
    FROM seasonality_weekday
    GROUP BY feed_id
),
strongest AS (
    SELECT feed_id, string_agg(route_id, '|' ORDER BY rank_no) AS maior_oferta
    FROM top_supply_routes WHERE rank_no <= 5 GROUP BY feed_id
),
weakest AS (
    SELECT feed_id, string_agg(route_id, '|' ORDER BY rank_no) AS gargalos
    FROM worst_headway_routes WHERE rank_no <= 5 GROUP BY feed_id
),
rainy AS (SELECT * FROM rain_aggregate WHERE choveu)
SELECT
    feed_id, n_linhas, n_paradas, DATE '2025-06-01' AS periodo_inicio, DATE '2026-05-31' AS periodo_fim,
    week.oferta_util, oferta_sabado, oferta_domingo,
    round((100 * (1 - oferta_domingo / nullif(week.oferta_util, 0)))::decimal(38, 6))::double AS queda_domingo_pct,
    maior_oferta, gargalos, coalesce(rainy.n_dias, 0) AS dias_com_chuva, oferta_media AS oferta_com_chuva,
    corr_precip_oferta, corr_temp_oferta
FROM week
JOIN network_kpis USING (feed_id)
JOIN weather_supply_corr USING (feed_id)
LEFT JOIN strongest USING (feed_id)
LEFT JOIN weakest USING (feed_id)
LEFT JOIN rainy USING (feed_id)
