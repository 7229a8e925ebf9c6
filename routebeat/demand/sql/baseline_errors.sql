-- uses: baseline_predictions
SELECT
    feed_id, count(*) AS n_valid, count(*) FILTER (used_fallback) AS n_fallback,
    avg(abs(prediction - demanda_estimada_sim)) AS mae, sqrt(avg(pow(prediction - demanda_estimada_sim, 2))) AS rmse
FROM baseline_predictions
WHERE prediction IS NOT NULL
GROUP BY ROLLUP (feed_id)
HAVING count(*) > 0
