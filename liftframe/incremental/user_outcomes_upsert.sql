WITH activity AS (
    SELECT
        user_id, count(DISTINCT event_id) AS event_count,
        {{utc_time: min(event_at)}} AS first_event_at, {{utc_time: max(event_at)}} AS last_event_at
    FROM shop_events
    GROUP BY user_id
)
SELECT
    user_id,
    coalesce(event_count, 0) AS event_count,
    coalesce(order_count, 0) AS order_count,
    coalesce(COLUMNS('started_session|viewed_product|added_to_cart|purchased'), 0),
    first_event_at,
    last_event_at,
    coalesce(revenue, 0) AS revenue
FROM activity
JOIN {{event_flags}} USING (user_id)
FULL JOIN {{user_revenue}} USING (user_id)
WHERE user_id IS NOT NULL
