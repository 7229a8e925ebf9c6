-- uses: mart_supply_daily
WITH means AS (
    SELECT
        feed_id, if(fim_de_semana, lower(dia_semana), 'weekday') AS day_type,
        count(*) FILTER (choveu) AS dias_com_chuva, count(*) FILTER (NOT choveu) AS dias_sem_chuva,
        avg(total_viagens) FILTER (choveu) AS oferta_com_chuva,
        avg(total_viagens) FILTER (NOT choveu) AS oferta_sem_chuva
    FROM mart_supply_daily
    WHERE choveu IS NOT NULL
    GROUP BY ALL
)
SELECT *, round((oferta_com_chuva - oferta_sem_chuva)::decimal(38, 6), 2)::double AS diferenca FROM means
