-- uses: timetable_rows, dq_unique_keys, dq_not_null, dq_relationships, dq_context_checks
WITH found (feed_id, check_kind, n) AS (
    SELECT feed_id, 'unique', 1 FROM dq_unique_keys
    UNION ALL SELECT feed_id, 'not_null', failures FROM dq_not_null
    UNION ALL SELECT feed_id, 'relationships', n_rows FROM dq_relationships
    UNION ALL
    SELECT feed_id, source_name, null_keys + repeated_keys
    FROM feeds JOIN dq_context_checks ON origin = estacao AND source_name = 'weather'
),
expected AS (
    SELECT feed_id, unnest(['unique', 'not_null', 'relationships', 'weather']) AS check_kind
    FROM (SELECT DISTINCT feed_id FROM timetable_rows)
)
SELECT
    feed_id, check_kind, coalesce(sum(n), 0)::bigint AS failures,
    coalesce(sum(sum(n)) OVER (PARTITION BY feed_id), 0) = 0 AS feed_passed
FROM expected
LEFT JOIN found USING (feed_id, check_kind)
GROUP BY feed_id, check_kind
