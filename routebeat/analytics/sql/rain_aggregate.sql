-- uses: mart_supply_daily
SELECT
    feed_id, choveu, if(choveu, 'com chuva', 'sem chuva') AS condicao, count(*) AS n_dias,
    round(avg(total_viagens)::decimal(38, 6))::double AS oferta_media,
    round(avg(headway_med_min)::decimal(38, 6), 2)::double AS headway_med_min
FROM mart_supply_daily
GROUP BY feed_id, choveu
