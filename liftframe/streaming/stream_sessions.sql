WITH gaps AS (
    SELECT
        *,
        event_at > lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) + INTERVAL 30 MINUTE
            AS opens
    FROM (SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_at) AS session_no
    FROM gaps
)
SELECT
    user_id,
    {{utc_time: min(event_at)}} AS started_at,
    {{utc_time: max(event_at)}} AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'purchase') > 0 AS purchased
FROM numbered
GROUP BY user_id, session_no
