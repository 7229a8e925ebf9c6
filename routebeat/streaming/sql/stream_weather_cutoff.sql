-- uses: timed_readings
SELECT
    estacao, data, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
    sum(precipitacao_mm) FILTER (on_time) AS precipitacao_total_mm,
    avg(temperatura_c) FILTER (on_time) AS temperatura_media_c,
    sum(precipitacao_mm) FILTER (NOT on_time) AS late_rain_mm
FROM (SELECT *, received_at < data + INTERVAL 28 HOURS AS on_time FROM timed_readings)
GROUP BY estacao, data
