-- uses: demand_features
WITH drawn AS (
    SELECT
        *,
        concat(feed_id, '|', route_id, '|', data, '|42|') AS noise_key,
        (('0x' || md5(noise_key || '1')[:8])::bigint + 1) / pow(2, 32) AS u1,
        (('0x' || md5(noise_key || '2')[:8])::bigint + 1) / pow(2, 32) AS u2,
        1 + 0.25 * choveu + 0.003 * precipitacao_total_mm - 0.004 * (temperatura_media_c - 20) AS weather_factor
    FROM demand_features
)
SELECT
    * EXCLUDE (noise_key, u1, u2, weather_factor),
    round_even(greatest(0, n_viagens * weather_factor * (1 + 0.05 * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2))), 1)
        AS demanda_estimada_sim,
    if(data < DATE '2026-03-01', 'train', 'valid') AS dataset_split
FROM drawn
