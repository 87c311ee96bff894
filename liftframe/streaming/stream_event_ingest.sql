SELECT
    {{utc_date: received_at}} AS received_date,
    CASE
        WHEN coalesce(user_id, '') = '' THEN 'no_user'
        WHEN coalesce(event_name, '') = '' THEN 'no_name'
        WHEN event_at IS NULL THEN 'no_time'
        ELSE 'accepted'
    END AS status,
    count(DISTINCT event_id) AS event_count,
    min(event_id) AS min_event_id,
    max(event_id) AS max_event_id
FROM shop_events
GROUP BY ALL
