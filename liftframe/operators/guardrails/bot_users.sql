WITH signs AS (
    SELECT
        user_id,
        count(*) OVER (PARTITION BY user_id, date_trunc('minute', {{utc_time: event_at}}))
            AS in_minute,
        count(*) OVER (PARTITION BY user_id, {{utc_date: event_at}}) AS in_day,
        false AS robot_agent
    FROM (SELECT DISTINCT * FROM shop_events WHERE event_at IS NOT NULL)
    UNION ALL
    SELECT user_id, 0, 0, true
    FROM page_loads
    WHERE user_agent ILIKE '%bot%' OR user_agent ILIKE '%crawler%'
)
SELECT
    user_id,
    max(in_minute) AS peak_per_minute, max(in_day) AS peak_per_day, bool_or(robot_agent) AS declared
FROM signs
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING peak_per_minute > 20 OR peak_per_day > 100 OR declared
