-- uses: fct_route_day, ingest_population
WITH served AS (
    SELECT regiao_codigo, count(DISTINCT feed_id) AS n_feeds, coalesce(sum(n_viagens), 0)::bigint AS total_viagens
    FROM feeds
    LEFT JOIN fct_route_day USING (feed_id)
    WHERE regiao_codigo IS NOT NULL
    GROUP BY regiao_codigo
),
towns AS (
    SELECT * FROM ingest_population
    QUALIFY row_number() OVER (PARTITION BY regiao_codigo ORDER BY valor DESC NULLS LAST, regiao_nome NULLS LAST) = 1
)
SELECT
    regiao_codigo, regiao_nome, valor AS populacao, n_feeds, total_viagens,
    CASE WHEN valor > 0 THEN total_viagens / 365 * 1000 / valor END AS viagens_dia_por_mil
FROM served
LEFT JOIN towns USING (regiao_codigo)
