SELECT
    experiment_id,
    user_id,
    first(variant ORDER BY assigned_at, variant) AS variant,
    {{utc_time: min(assigned_at)}} AS assigned_at,
    count(DISTINCT variant) = 2 AS in_both_arms
FROM shop_assignments
WHERE user_id IS NOT NULL AND assigned_at IS NOT NULL AND variant IN ('control', 'treatment')
GROUP BY experiment_id, user_id
