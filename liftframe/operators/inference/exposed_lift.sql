WITH triggered AS (
    SELECT experiment_id, user_id, min(exposed_at) AS triggered_at
    FROM {{members}}
    JOIN variant_exposures USING (experiment_id, user_id)
    WHERE exposed_at >= assigned_at
    GROUP BY ALL
), outcomes AS (
    SELECT
        experiment_id, user_id, c, t, triggered_at,
        bool_or(event_name = 'purchase' AND event_at >= triggered_at) AS converted
    FROM {{member_events}}
    LEFT JOIN triggered USING (experiment_id, user_id)
    GROUP BY ALL
)
SELECT
    experiment_id,
    count(triggered_at) FILTER (c) AS control_users,
    count(triggered_at) FILTER (t) AS treatment_users,
    count(*) FILTER (c AND converted) AS control_conversions,
    count(*) FILTER (t AND converted) AS treatment_conversions,
    count(triggered_at) / count(*) AS trigger_rate,
    treatment_conversions / treatment_users - control_conversions / control_users AS absolute_lift,
    {{pooled_z: control_conversions; control_users; treatment_conversions; treatment_users}}
        AS z_score
FROM outcomes
GROUP BY experiment_id
HAVING control_users > 0 AND treatment_users > 0
