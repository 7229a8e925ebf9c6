-- uses: period_trends
SELECT * EXCLUDE (route_id) FROM period_trends WHERE route_id IS NULL
