-- uses: window_days, dim_weather
WITH station_days AS (
    SELECT estacao, unnest((SELECT list(data) FROM window_days)) AS data
    FROM (SELECT estacao FROM weather_hours UNION SELECT estacao FROM feeds)
    WHERE estacao IS NOT NULL
),
gap_days AS (
    SELECT *, data - (row_number() OVER (PARTITION BY estacao ORDER BY data))::int AS gap
    FROM station_days
    LEFT JOIN dim_weather USING (estacao, data)
    WHERE precipitacao_total_mm IS NULL
)
SELECT
    estacao, min(data) AS gap_start, max(data) AS gap_end, count(*)::int AS n_days,
    (count(*) - count(horas_observadas))::int AS n_absent_days,
    (SELECT count(*) FROM feeds WHERE feeds.estacao = gap_days.estacao) AS n_feeds
FROM gap_days
GROUP BY estacao, gap
