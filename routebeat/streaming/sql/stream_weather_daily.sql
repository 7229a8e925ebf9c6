-- uses: timed_readings
WITH standing AS (
    SELECT estacao, data, precipitacao_mm AS rain, temperatura_c AS warmth
    FROM timed_readings
    WHERE hora_utc IS NOT NULL AND estacao != ''
    QUALIFY row_number() OVER (
        PARTITION BY estacao, data, hora_utc ORDER BY received_at DESC, rain DESC NULLS LAST, warmth DESC NULLS LAST
    ) = 1
)
SELECT
    estacao, data, sum(rain) AS precipitacao_total_mm, avg(warmth) AS temperatura_media_c,
    min(warmth) AS temperatura_min_c, max(warmth) AS temperatura_max_c, count(*) AS horas_observadas,
    sum(rain) > 0 AS choveu
FROM standing
GROUP BY estacao, data
