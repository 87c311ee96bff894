WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY experiment_id, revenue) AS ties,
        rank() OVER (PARTITION BY experiment_id ORDER BY revenue) + (ties - 1) / 2 AS mid_rank
    FROM {{arm_units}}
), sums AS (
    SELECT
        experiment_id,
        count(*) AS n, count(*) FILTER (c) AS nc, count(*) FILTER (t) AS nt,
        sum(mid_rank) FILTER (t) - nt * (nt + 1) / 2 AS u,
        if(
            max(ties) = n,
            0,
            (u - nc * nt / 2) / sqrt(nc * nt / 12 * (n + 1 - sum(ties * ties - 1) / (n * (n - 1))))
        ) AS z_score
    FROM ranked
    GROUP BY experiment_id
    HAVING nc > 0 AND nt > 0
)
SELECT
    experiment_id, nc AS control_users, nt AS treatment_users,
    u AS u_statistic, u / (nc * nt) AS superiority, z_score, {{two_sided_p: z_score}} AS p_value
FROM sums
