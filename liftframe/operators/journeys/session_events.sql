-- The distinct events that belong to a visit, with their user's device.
SELECT *
FROM {{device_events}}
WHERE user_id IS NOT NULL AND session_id <> '' AND event_at IS NOT NULL
