WITH lines AS {{classified_lines}}
SELECT
    line_id, feed, status,
    if(feed IN ('users', 'assignments'), f[1], f[2]) AS user_id,
    CASE feed WHEN 'events' THEN f[4] WHEN 'orders' THEN NULL ELSE f[3] END AS label,
    happened_at,
    if(feed = 'orders', f[4], NULL)::DECIMAL(18, 2) AS revenue
FROM lines
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, feed, status FROM lines WHERE status <> 'loaded'
