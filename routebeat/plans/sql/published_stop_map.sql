-- uses: dq_report, dim_stop, stop_passages
WITH located AS (
    SELECT dim_stop.*, coalesce(n_passagens, 0) AS n_passagens
    FROM dim_stop
    SEMI JOIN (SELECT feed_id FROM dq_report WHERE feed_passed) USING (feed_id)
    LEFT JOIN stop_passages USING (feed_id, stop_id)
    WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY feed_id ORDER BY n_passagens DESC, stop_id))::int AS rank_no FROM located
)
SELECT
    *, rank_no <= 1500 AS shown, n_passagens / greatest(1, max(n_passagens) OVER feed) AS intensidade,
    median(stop_lat) FILTER (rank_no <= 1500) OVER feed AS center_lat,
    median(stop_lon) FILTER (rank_no <= 1500) OVER feed AS center_lon
FROM ranked
WINDOW feed AS (PARTITION BY feed_id)
