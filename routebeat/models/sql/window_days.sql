SELECT DATE '2025-06-01' + day_no::int AS data FROM range(365) AS days(day_no)
