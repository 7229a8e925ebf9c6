-- uses: fct_route_day
SELECT
    feed_id, year(data)::int AS ano, month(data)::int AS mes, count(DISTINCT data) AS n_dias,
    round((sum(n_viagens) / count(DISTINCT data))::decimal(38, 6), 1)::double AS media_viagens_dia
FROM fct_route_day
WHERE data BETWEEN DATE '2025-08-15' AND DATE '2026-03-15'
GROUP BY ALL
