-- uses: payload_elements
SELECT
    payload_id,
    json_extract_string(element, '$.NN') AS nivel,
    json_extract_string(element, '$.D1C') AS regiao_codigo,
    json_extract_string(element, '$.D1N') AS regiao_nome,
    try_cast(regexp_extract(json_extract_string(element, '$.V'), '^[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*$', 1) AS bigint)
        AS valor,
    json_extract_string(element, '$.MN') AS unidade
FROM payload_elements
WHERE element_no > 1
