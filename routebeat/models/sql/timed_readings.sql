-- uses: window_days
SELECT
    data, hora_utc, estacao, uf, received_at,
    CASE WHEN isfinite(precipitacao_mm) THEN precipitacao_mm END AS precipitacao_mm,
    CASE WHEN isfinite(temperatura_c) THEN temperatura_c END AS temperatura_c
FROM weather_hours
JOIN window_days USING (data)
