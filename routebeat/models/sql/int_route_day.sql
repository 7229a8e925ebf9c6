-- uses: pattern_supply, service_dates
WITH sums AS (
    SELECT
        feed_id, route_id, data, iso_dia_semana, sum(partidas_dia) AS departures,
        sum(partidas_dia * headway_med_secs) AS waits, sum(partidas_dia * n_paradas) AS calls,
        count(DISTINCT trip_id) AS n_padroes
    FROM pattern_supply
    JOIN service_dates USING (feed_id, service_id)
    GROUP BY ALL
)
SELECT
    feed_id, route_id, data, route_id || '|' || data::varchar AS viagem_dia_sk, iso_dia_semana,
    departures AS n_viagens,
    CASE WHEN round(departures, 6) != 0 THEN waits / departures END AS headway_med_secs,
    CASE WHEN round(departures, 6) != 0 THEN calls / departures END AS paradas_por_viagem_med,
    n_padroes
FROM sums
