-- uses: stg_weather, ingest_population
WITH row_keys (source_name, origin, row_key, n) AS (
    SELECT 'weather', estacao, clima_sk, count(*) FROM stg_weather GROUP BY estacao, clima_sk
    UNION ALL
    SELECT 'population', uf, regiao_codigo, count(*) FROM ingest_population GROUP BY uf, regiao_codigo
)
SELECT
    source_name, origin, sum(n)::bigint AS n_rows,
    coalesce(sum(n) FILTER (row_key IS NULL), 0)::bigint AS null_keys,
    count(row_key) FILTER (n > 1) AS repeated_keys,
    bool_and(row_key IS NOT NULL AND n = 1) AS passed
FROM row_keys
GROUP BY source_name, origin
