SELECT
    order_id, user_id, {{utc_time: ordered_at}} AS ordered_at, revenue, change_id AS last_change_id
FROM order_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id) AND change_type <> 'delete'
UNION
SELECT order_id, user_id, {{utc_time: ordered_at}}, revenue, NULL
FROM shop_orders
ANTI JOIN order_changes USING (order_id)
