SELECT DISTINCT
    event_id,
    user_id,
    {{utc_time: event_at}} AS carted_at,
    if(carted_at + INTERVAL 24 HOUR < TIMESTAMP '2025-04-28', 'abandoned', 'pending') AS status
FROM shop_events cart
WHERE event_name = 'add_to_cart' AND user_id IS NOT NULL AND event_at IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM shop_events buy
    WHERE buy.event_name = 'purchase' AND buy.user_id = cart.user_id
        AND buy.event_at BETWEEN cart.event_at AND cart.event_at + INTERVAL 24 HOUR
)
