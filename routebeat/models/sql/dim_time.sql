-- uses: window_days, service_dates
SELECT
    data, year(data)::int AS ano, month(data)::int AS mes, day(data)::int AS dia,
    isodow(data)::int AS iso_dia_semana, dayname(data) AS dia_semana, monthname(data) AS nome_mes,
    isodow(data) > 5 AS fim_de_semana, count(DISTINCT feed_id) AS n_feeds
FROM window_days
LEFT JOIN service_dates USING (data)
GROUP BY data
