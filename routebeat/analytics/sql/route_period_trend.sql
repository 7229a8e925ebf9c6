-- uses: period_trends
SELECT * FROM period_trends WHERE route_id IS NOT NULL
