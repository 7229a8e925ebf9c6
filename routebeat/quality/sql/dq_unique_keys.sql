-- uses: timetable_rows
SELECT feed_id, table_name, key_value, count(*) AS n_rows, count(DISTINCT cells) AS n_versions
FROM timetable_rows
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
