-- uses: stg_population
SELECT regiao_codigo, regiao_nome, populacao FROM stg_population
