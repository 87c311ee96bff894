SELECT user_id, count(*) AS order_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY user_id
