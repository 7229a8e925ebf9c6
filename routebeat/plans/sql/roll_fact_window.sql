-- uses: pattern_supply, stg_calendar
WITH route_days AS (
    SELECT feed_id, route_id, data, round(sum(partidas_dia)::decimal(38, 6)) AS departures
    FROM stg_calendar
    JOIN (SELECT DATE '2025-06-01' + day_no::int AS data FROM range(395) AS days(day_no))
        ON data BETWEEN start_date AND end_date
    JOIN pattern_supply USING (feed_id, service_id)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(data)] = 1
    GROUP BY ALL
)
SELECT
    feed_id, year(data)::int AS ano, month(data)::int AS mes,
    CASE WHEN data < DATE '2025-07-01' THEN 'removed' WHEN data > DATE '2026-05-31' THEN 'added' ELSE 'kept' END
        AS change_type,
    count(*) FILTER (data <= DATE '2026-05-31') AS rows_before,
    count(*) FILTER (data >= DATE '2025-07-01') AS rows_after,
    sum(if(data >= DATE '2025-07-01', departures, 0))::bigint AS total_viagens
FROM route_days
GROUP BY ALL
