WITH loaded AS (SELECT * FROM {{classified_lines}} WHERE status = 'loaded'),
assigned AS (
    SELECT DISTINCT f[1] AS user_id, f[2] AS experiment_id, f[3] = 'treatment' AS t, happened_at
    FROM loaded
    WHERE feed = 'assignments' AND f[2] IS NOT NULL AND f[3] IN ('control', 'treatment')
), active AS (
    SELECT f[2] AS user_id, bool_or(f[4] = 'purchase') AS bought
    FROM loaded
    WHERE feed = 'events' AND f[2] IN (SELECT f[1] FROM loaded WHERE feed = 'users')
    GROUP BY ALL
), spending AS (
    SELECT f[2] AS user_id, sum(f[4]::DECIMAL(18, 2)) AS spent
    FROM loaded
    WHERE feed = 'orders'
    GROUP BY ALL
), compared AS (
    SELECT
        experiment_id,
        count(*) FILTER (NOT t) AS control_users,
        count(*) FILTER (t) AS treatment_users,
        count(*) FILTER (NOT t AND bought) AS control_conversions,
        count(*) FILTER (t AND bought) AS treatment_conversions,
        coalesce(sum(spent) FILTER (NOT t), 0)::DOUBLE AS control_revenue,
        coalesce(sum(spent) FILTER (t), 0)::DOUBLE AS treatment_revenue,
        treatment_conversions / treatment_users - control_conversions / control_users
            AS absolute_lift,
        {{pooled_z: control_conversions; control_users; treatment_conversions; treatment_users}}
            AS z_score
    FROM assigned
    JOIN active USING (user_id)
    LEFT JOIN spending USING (user_id)
    GROUP BY experiment_id
    HAVING control_users > 0 AND treatment_users > 0
)
SELECT *, {{two_sided_p: z_score}} < 0.05 AS significant FROM compared
