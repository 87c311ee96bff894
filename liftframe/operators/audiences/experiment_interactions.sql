WITH cells AS (
    SELECT
        a.experiment_id AS experiment_a, b.experiment_id AS experiment_b,
        a.variant[1] || b.variant[1] AS cell, count(*) AS n, avg(coalesce(purchased, 0)) AS p
    FROM {{members}} a
    JOIN {{members}} b USING (user_id)
    LEFT JOIN {{event_flags}} USING (user_id)
    WHERE a.experiment_id < b.experiment_id
    GROUP BY ALL
)
SELECT
    experiment_a,
    experiment_b,
    max(if(cell = 'cc', n, 0)) AS users_cc,
    max(if(cell = 'ct', n, 0)) AS users_ct,
    max(if(cell = 'tc', n, 0)) AS users_tc,
    max(if(cell = 'tt', n, 0)) AS users_tt,
    sum(n) * (users_cc * users_tt - users_ct * users_tc) ** 2
        / nullif((users_cc + users_ct) * (users_tc + users_tt), 0)
        / nullif((users_cc + users_tc) * (users_ct + users_tt), 0) AS split_chi_square,
    if(count(*) = 4, sum(if(cell IN ('cc', 'tt'), p, -p)), NULL) AS interaction,
    if(sum(p * (1 - p)) = 0, 0 * interaction, interaction / sqrt(sum(p * (1 - p) / n))) AS z_score
FROM cells
GROUP BY experiment_a, experiment_b
