WITH visits AS (
    SELECT
        device,
        {{utc_date: min(event_at)}} AS session_date,
        list(event_name) AS names,
        epoch_us(max(event_at)) - epoch_us(min(event_at)) AS micros
    FROM {{session_events}}
    GROUP BY user_id, session_id, device
)
SELECT
    session_date,
    device,
    count(*) AS sessions,
    count(*) FILTER (len(names) = 1) AS bounces,
    count(*) FILTER (list_contains(names, 'product_view')) AS with_view,
    count(*) FILTER (list_contains(names, 'add_to_cart')) AS with_cart,
    count(*) FILTER (list_contains(names, 'purchase')) AS with_purchase,
    median(micros) / 1e6 AS median_seconds
FROM visits
GROUP BY ALL
