SELECT payload_id, generate_subscripts(elements, 1) AS element_no, unnest(elements) AS element
FROM (
    SELECT payload_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
    FROM population_payloads
)
