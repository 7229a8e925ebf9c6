-- uses: stg_routes
SELECT
    *,
    CASE route_type
        WHEN 0 THEN 'Bonde/Tram' WHEN 1 THEN 'Metrô' WHEN 2 THEN 'Trem' WHEN 3 THEN 'Ônibus'
        ELSE route_type::varchar
    END AS modo
FROM stg_routes
