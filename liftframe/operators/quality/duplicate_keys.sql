SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'shop_users' AS table_name, user_id AS key_value FROM shop_users
    UNION ALL SELECT 'shop_events', event_id::VARCHAR FROM shop_events
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
)
GROUP BY ALL
HAVING copies > 1
