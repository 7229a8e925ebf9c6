-- uses: payload_towns, population_payload_check
SELECT uf, nivel, regiao_codigo, regiao_nome, valor, unidade
FROM payload_towns
JOIN population_payload_check USING (payload_id)
WHERE in_force
