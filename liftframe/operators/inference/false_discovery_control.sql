WITH ranked AS (
    SELECT experiment_id, p_value, row_number() OVER (ORDER BY p_value) AS j, count(*) OVER () AS k
    FROM {{analyze_experiments}}
    WHERE status <> 'missing_arm'
)
SELECT
    experiment_id,
    p_value,
    least(1, min(k * p_value / j) OVER (ORDER BY j DESC)) AS q_value,
    least(1, max((k - j + 1) * p_value) OVER (ORDER BY j)) AS holm_p_value,
    q_value < 0.05 AS discovery
FROM ranked
