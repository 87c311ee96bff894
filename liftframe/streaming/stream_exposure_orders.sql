SELECT order_id, experiment_id, user_id, exposure_id, variant, revenue
FROM shop_orders
JOIN variant_exposures USING (user_id)
WHERE exposed_at BETWEEN ordered_at - INTERVAL 24 HOUR AND ordered_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, experiment_id ORDER BY exposed_at DESC, exposure_id DESC
)
