WITH groups AS (
    SELECT
        experiment_id, variant, page_type,
        count(*) AS loads, list(latency_ms ORDER BY latency_ms) AS latencies
    FROM {{members}}
    JOIN (SELECT DISTINCT * FROM page_loads) USING (user_id)
    WHERE loaded_at >= assigned_at AND latency_ms >= 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (latencies),
    latencies[(50 * loads + 99) // 100] AS p50_ms,
    latencies[(95 * loads + 99) // 100] AS p95_ms,
    latencies[(99 * loads + 99) // 100] AS p99_ms,
    latencies[-1] AS max_ms
FROM groups
