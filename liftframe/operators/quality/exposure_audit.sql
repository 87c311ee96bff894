WITH pairs AS (
    SELECT
        experiment_id, user_id, m.variant AS arm, x.variant AS shown, exposure_id,
        exposed_at < assigned_at AS early
    FROM {{members}} m
    FULL JOIN variant_exposures x USING (experiment_id, user_id)
)
SELECT
    experiment_id,
    count(DISTINCT user_id) FILTER (arm IS NOT NULL) AS members,
    count(DISTINCT user_id) FILTER (exposure_id IS NULL) AS never_exposed,
    count(DISTINCT user_id) FILTER (shown <> arm) AS wrong_variant,
    count(DISTINCT user_id) FILTER (early) AS exposed_early,
    count(DISTINCT user_id) FILTER (arm IS NULL) AS exposed_unassigned
FROM (SELECT experiment_id FROM shop_assignments UNION SELECT experiment_id FROM variant_exposures)
LEFT JOIN pairs USING (experiment_id)
GROUP BY experiment_id
