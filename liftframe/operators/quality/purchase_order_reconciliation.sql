WITH records AS (
    SELECT
        'order_without_purchase' AS finding, order_id AS record_id, user_id,
        {{utc_time: ordered_at}} AS happened_at, revenue
    FROM shop_orders
    UNION
    SELECT 'purchase_without_order', event_id::VARCHAR, user_id, {{utc_time: event_at}}, NULL
    FROM shop_events
    WHERE event_name = 'purchase'
)
SELECT *
FROM records mine
ANTI JOIN records other
    ON other.user_id = mine.user_id AND other.finding <> mine.finding
    AND abs(epoch_us(other.happened_at) - epoch_us(mine.happened_at)) <= 300000000
