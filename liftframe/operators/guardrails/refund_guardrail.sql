WITH bought AS (
    SELECT
        experiment_id, variant = 'treatment' AS t, o.user_id, refunded,
        coalesce(revenue, 0) - coalesce(refunded, 0) AS net
    FROM {{members}} m
    LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o
        ON o.user_id = m.user_id AND ordered_at >= assigned_at
    LEFT JOIN (
        SELECT order_id, sum(coalesce(amount, 0)) AS refunded
        FROM (SELECT DISTINCT * FROM order_refunds)
        GROUP BY order_id
    ) USING (order_id)
)
SELECT
    experiment_id,
    count(DISTINCT user_id) FILTER (NOT t) AS control_buyers,
    count(DISTINCT user_id) FILTER (t) AS treatment_buyers,
    count(DISTINCT user_id) FILTER (NOT t AND refunded IS NOT NULL) AS control_refunders,
    count(DISTINCT user_id) FILTER (t AND refunded IS NOT NULL) AS treatment_refunders,
    sum(if(t, 0, net))::DOUBLE AS control_net_revenue,
    sum(if(t, net, 0))::DOUBLE AS treatment_net_revenue,
    {{pooled_z: control_refunders; control_buyers; treatment_refunders; treatment_buyers}}
        AS z_score,
    coalesce(z_score > 1.96, false) AS breached
FROM bought
GROUP BY experiment_id
