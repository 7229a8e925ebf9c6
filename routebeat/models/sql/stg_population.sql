-- uses: ingest_population
SELECT uf, nivel, regiao_codigo, regiao_nome, valor AS populacao, unidade FROM ingest_population
