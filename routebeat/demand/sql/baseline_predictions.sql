-- uses: demand_dataset
WITH means AS (
    SELECT
        *,
        if(dataset_split = 'train', demanda_estimada_sim, NULL) AS known,
        avg(known) OVER (PARTITION BY feed_id, route_id) AS route_mean,
        avg(known) OVER () AS overall_mean
    FROM demand_dataset
)
SELECT
    feed_id, route_id, data, demanda_estimada_sim, coalesce(route_mean, overall_mean) AS prediction,
    route_mean IS NULL AS used_fallback
FROM means
WHERE dataset_split = 'valid'
