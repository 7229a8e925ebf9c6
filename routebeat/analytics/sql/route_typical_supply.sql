-- uses: fct_route_day, listed_routes
SELECT feed_id, route_id, route_short_name, modo, coalesce(avg(n_viagens), 0) AS oferta_tipica
FROM listed_routes
LEFT JOIN fct_route_day USING (feed_id, route_id)
GROUP BY ALL
