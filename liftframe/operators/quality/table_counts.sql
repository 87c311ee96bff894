WITH stored AS (
    SELECT 'shop_users' AS table_name, * FROM shop_users
    UNION ALL BY NAME SELECT 'shop_assignments' AS table_name, * FROM shop_assignments
    UNION ALL BY NAME SELECT 'shop_events' AS table_name, * FROM shop_events
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, * FROM shop_orders
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS distinct_rows,
    coalesce(sum(copies) FILTER (user_id IS NULL), 0)::BIGINT AS null_user_rows,
    coalesce(sum(copies) FILTER (user_id IS NOT NULL AND known IS NULL), 0)::BIGINT
        AS unknown_user_rows
FROM (SELECT unnest(['shop_users', 'shop_assignments', 'shop_events', 'shop_orders']) AS table_name)
LEFT JOIN (SELECT *, count(*) AS copies FROM stored GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM shop_users) USING (user_id)
GROUP BY table_name
