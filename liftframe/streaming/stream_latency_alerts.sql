SELECT
    window_start,
    page_type,
    count(*) AS loads,
    count(*) FILTER (latency_ms > 2000) AS slow_loads,
    avg(latency_ms) AS mean_ms,
    slow_loads >= 3 AND slow_loads * 5 > loads AS alert
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, {{utc_time: loaded_at}})
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM page_loads WHERE loaded_at IS NOT NULL AND latency_ms >= 0)
)
GROUP BY window_start, page_type
