WITH cuts AS (
    SELECT
        *,
        unnest(['overall', 'device', 'experiment_date']) AS dimension,
        unnest([NULL, device, {{utc_date: assigned_at}}::VARCHAR]) AS segment
    FROM (SELECT DISTINCT * FROM shop_assignments WHERE variant IN ('control', 'treatment'))
    LEFT JOIN (SELECT DISTINCT user_id, device FROM shop_users) USING (user_id)
    LEFT JOIN experiment_plans USING (experiment_id)
), counts AS (
    SELECT
        experiment_id, dimension, segment,
        count(*) FILTER (variant = 'control') AS control_users,
        count(*) FILTER (variant = 'treatment') AS treatment_users,
        max(if(treatment_share > 0 AND treatment_share < 1, treatment_share, 0.5))
            AS expected_share,
        (treatment_users - count(*) * expected_share) ** 2
            / (count(*) * expected_share * (1 - expected_share)) AS chi_square
    FROM cuts
    GROUP BY experiment_id, dimension, segment
)
SELECT *, p_value >= 0.01 AS passed
FROM (SELECT *, {{two_sided_p: sqrt(chi_square)}} AS p_value FROM counts)
