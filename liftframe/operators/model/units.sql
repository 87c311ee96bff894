-- The distinct assignments of known, active users, with their outcomes.
SELECT *
    REPLACE (coalesce(revenue, 0) AS revenue, coalesce(priced_orders, 0) AS priced_orders),
    {{utc_date: assigned_at}} AS experiment_date
FROM (SELECT DISTINCT * FROM shop_assignments)
JOIN (SELECT DISTINCT * FROM shop_users) USING (user_id)
JOIN {{event_flags}} USING (user_id)
LEFT JOIN (
    SELECT user_id, sum(revenue) AS revenue, count(revenue) AS priced_orders
    FROM (SELECT DISTINCT * FROM shop_orders)
    GROUP BY user_id
) USING (user_id)
