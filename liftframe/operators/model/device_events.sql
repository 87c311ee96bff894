-- The distinct events, each with the device of its user if that is known.
SELECT *
FROM (SELECT DISTINCT * FROM shop_events)
LEFT JOIN (SELECT DISTINCT user_id, device FROM shop_users) USING (user_id)
