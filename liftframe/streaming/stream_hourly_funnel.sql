SELECT
    date_trunc('hour', {{utc_time: event_at}}) AS hour_start,
    device,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'session_start') AS session_starts,
    count(*) FILTER (event_name = 'product_view') AS product_views,
    count(*) FILTER (event_name = 'add_to_cart') AS carts,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM {{device_events}}
WHERE event_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 5 MINUTE
GROUP BY ALL
