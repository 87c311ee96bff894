-- Each member with each of their events from assignment on, or with nulls if there is none.
SELECT
    m.*, variant = 'control' AS c, variant = 'treatment' AS t, event_name, event_at,
    {{whole_hours: assigned_at; event_at}} AS hour_no
FROM {{members}} m
LEFT JOIN shop_events e ON e.user_id = m.user_id AND event_at >= assigned_at
