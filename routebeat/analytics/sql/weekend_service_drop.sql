-- uses: fct_route_day
WITH means AS (
    SELECT
        feed_id, route_id,
        avg(n_viagens) FILTER (iso_dia_semana <= 5) AS oferta_util,
        coalesce(avg(n_viagens) FILTER (iso_dia_semana = 6), 0) AS oferta_sabado,
        coalesce(avg(n_viagens) FILTER (iso_dia_semana = 7), 0) AS oferta_domingo
    FROM fct_route_day
    WHERE route_id IS NOT NULL
    GROUP BY ALL
),
drops AS (
    SELECT
        *,
        round((100 * (1 - oferta_sabado / oferta_util))::decimal(38, 6), 1)::double AS queda_sabado_pct,
        round((100 * (1 - oferta_domingo / oferta_util))::decimal(38, 6), 1)::double AS queda_domingo_pct
    FROM means
    WHERE oferta_util > 0
)
SELECT *, (rank() OVER (PARTITION BY feed_id ORDER BY queda_domingo_pct DESC))::int AS rank_no FROM drops
