-- uses: timed_readings
SELECT
    estacao, data, sum(precipitacao_mm) AS precipitacao_total_mm, avg(temperatura_c) AS temperatura_media_c,
    min(temperatura_c) AS temperatura_min_c, max(temperatura_c) AS temperatura_max_c, count(*) AS horas_observadas
FROM timed_readings
GROUP BY estacao, data
