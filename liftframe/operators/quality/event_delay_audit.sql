SELECT
    {{utc_date: received_at}} AS received_date,
    device,
    count(*) AS event_count,
    count(*) FILTER (delay IS NULL) AS undated,
    count(*) FILTER (delay < 0) AS clock_ahead,
    count(*) FILTER (delay >= 0 AND delay <= 60) AS within_minute,
    count(*) FILTER (delay > 60 AND delay <= 3600) AS within_hour,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS over_day,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_at)) / 1e6 AS delay FROM {{device_events}})
GROUP BY ALL
