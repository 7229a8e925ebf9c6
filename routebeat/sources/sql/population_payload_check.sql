-- uses: payload_elements, payload_towns
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN json_type(CASE WHEN json_valid(body) THEN body END) IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
            WHEN payload_id IN (
                SELECT payload_id FROM payload_elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
            ) THEN 'unreadable'
            WHEN payload_id IN (SELECT payload_id FROM payload_towns) THEN 'ok'
            ELSE 'no_rows'
        END AS status
    FROM population_payloads
),
counted AS (
    SELECT payload_id, 'ok' AS status, count(*) AS n_regions, count(*) - count(valor) AS n_missing
    FROM payload_towns
    GROUP BY payload_id
)
SELECT
    payload_id, uf, status, n_regions, n_missing,
    status = 'ok' AND row_number() OVER (PARTITION BY uf, status ORDER BY fetched_at DESC, payload_id DESC) = 1
        AS in_force
FROM judged
LEFT JOIN counted USING (payload_id, status)
