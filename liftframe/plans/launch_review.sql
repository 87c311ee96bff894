WITH outcomes AS (
    SELECT
        experiment_id, variant = 'treatment' AS t,
        EXISTS (
            FROM shop_events e
            WHERE e.user_id = m.user_id AND event_at >= assigned_at AND event_name = 'purchase'
        ) AS converted,
        EXISTS (
            FROM variant_exposures x
            WHERE (x.experiment_id, x.user_id) = (m.experiment_id, m.user_id)
                AND exposed_at >= assigned_at
                AND x.variant IN ('control', 'treatment') AND x.variant <> m.variant
        ) AS crossed,
        (
            SELECT bool_or(EXISTS (FROM order_refunds r WHERE r.order_id = o.order_id))
            FROM shop_orders o
            WHERE o.user_id = m.user_id AND ordered_at >= assigned_at
        ) AS refunded,
        (
            SELECT bool_or(latency_ms > 2000)
            FROM page_loads p
            WHERE p.user_id = m.user_id AND loaded_at >= assigned_at AND latency_ms >= 0
        ) AS slow
    FROM {{members}} m
    WHERE user_id NOT IN (
        SELECT user_id FROM {{bot_users}} WHERE peak_per_minute > 20 OR peak_per_day > 100
    )
), counts AS (
    SELECT
        experiment_id, count(*) AS users, count(*) FILTER (crossed) AS crossed_users,
        count(*) FILTER (NOT t) AS nc, count(*) FILTER (NOT t AND converted) AS xc,
        count(*) FILTER (t) AS nt, count(*) FILTER (t AND converted) AS xt,
        count(refunded) FILTER (NOT t) AS oc, count(*) FILTER (NOT t AND refunded) AS rc,
        count(refunded) FILTER (t) AS ot, count(*) FILTER (t AND refunded) AS rt,
        count(slow) FILTER (NOT t) AS mc, count(*) FILTER (NOT t AND slow) AS sc,
        count(slow) FILTER (t) AS mt, count(*) FILTER (t AND slow) AS st
    FROM outcomes
    GROUP BY experiment_id
    HAVING nc > 0 AND nt > 0
), planned AS (
    SELECT *, if(treatment_share > 0 AND treatment_share < 1, treatment_share, 0.5) AS s
    FROM counts LEFT JOIN experiment_plans USING (experiment_id)
)
SELECT
    experiment_id, users,
    -- The chi-square statistic with one degree of freedom whose p-value is 0.01.
    (nt - users * s) ** 2 / (users * s * (1 - s)) <= 6.6348966010212145 AS srm_passed,
    crossed_users,
    {{pooled_z: xc; nc; xt; nt}} AS conversion_z,
    coalesce({{pooled_z: rc; oc; rt; ot}}, 0) AS refund_z,
    coalesce({{pooled_z: sc; mc; st; mt}}, 0) AS slow_z,
    CASE
        WHEN NOT srm_passed OR crossed_users / users > 0.05 THEN 'invalid'
        WHEN conversion_z < -1.96
            OR refund_z > 1.96 AND rt / ot - rc / oc > 0.025
            OR slow_z > 1.96 AND st / mt - sc / mc > 0.025 THEN 'harmful'
        WHEN conversion_z > 1.96 THEN 'positive'
        ELSE 'inconclusive'
    END AS verdict
FROM planned
