WITH counts AS (
    SELECT DISTINCT
        experiment_id,
        {{utc_date: assigned_at}} AS experiment_date,
        count(*) OVER so_far AS n,
        count(*) FILTER (variant = 'treatment') OVER so_far AS nt,
        if(treatment_share > 0 AND treatment_share < 1, treatment_share, 0.5) AS s
    FROM (SELECT DISTINCT * FROM shop_assignments)
    LEFT JOIN experiment_plans USING (experiment_id)
    WHERE assigned_at IS NOT NULL AND variant IN ('control', 'treatment')
    WINDOW so_far AS (PARTITION BY experiment_id ORDER BY {{utc_date: assigned_at}})
)
SELECT *, {{two_sided_p: sqrt(chi_square)}} < 0.01 AS alert
FROM (
    SELECT
        experiment_id, experiment_date, n - nt AS control_users, nt AS treatment_users,
        (nt - n * s) ** 2 / (n * s * (1 - s)) AS chi_square
    FROM counts
)
