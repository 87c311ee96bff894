WITH weeks AS (
    SELECT
        experiment_id,
        (hour_no // 168)::INT AS week_no,
        count(DISTINCT user_id) FILTER (c) AS control_active,
        count(DISTINCT user_id) FILTER (t) AS treatment_active,
        count(DISTINCT user_id) FILTER (c AND event_name = 'purchase') AS control_buyers,
        count(DISTINCT user_id) FILTER (t AND event_name = 'purchase') AS treatment_buyers,
        treatment_buyers / nullif(treatment_active, 0) - control_buyers / nullif(control_active, 0)
            AS absolute_lift
    FROM {{member_events}}
    WHERE event_at IS NOT NULL
    GROUP BY experiment_id, week_no
)
SELECT weeks.*, weeks.absolute_lift - opening.absolute_lift AS change_from_first_week
FROM weeks
LEFT JOIN (SELECT * FROM weeks WHERE week_no = 0) opening USING (experiment_id)
