WITH seen AS {{member_events}},
sizes AS (
    SELECT
        experiment_id,
        count(DISTINCT user_id) FILTER (c) AS nc, count(DISTINCT user_id) FILTER (t) AS nt
    FROM seen
    GROUP BY experiment_id
)
SELECT
    experiment_id,
    event_name,
    count(DISTINCT user_id) FILTER (c) AS control_affected,
    count(DISTINCT user_id) FILTER (t) AS treatment_affected,
    control_affected / nc AS control_rate,
    treatment_affected / nt AS treatment_rate,
    {{pooled_z: control_affected; nc; treatment_affected; nt}} AS z_score,
    CASE WHEN z_score > 1.96 THEN 'up' WHEN z_score < -1.96 THEN 'down' ELSE 'flat' END AS direction
FROM seen
JOIN sizes USING (experiment_id)
WHERE nc > 0 AND nt > 0 AND event_name IS NOT NULL
GROUP BY experiment_id, event_name, nc, nt
