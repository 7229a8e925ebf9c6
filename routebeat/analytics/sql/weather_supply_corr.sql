-- uses: mart_supply_daily
WITH correlated AS (
    SELECT
        feed_id, count(precipitacao_total_mm) AS n_dias, corr(precipitacao_total_mm, total_viagens) AS rain,
        corr(temperatura_media_c, total_viagens) FILTER (precipitacao_total_mm IS NOT NULL) AS warmth
    FROM mart_supply_daily
    GROUP BY feed_id
)
SELECT
    feed_id, n_dias,
    round(try_cast(rain AS decimal(38, 6)), 4)::double AS corr_precip_oferta,
    round(try_cast(warmth AS decimal(38, 6)), 4)::double AS corr_temp_oferta
FROM correlated
