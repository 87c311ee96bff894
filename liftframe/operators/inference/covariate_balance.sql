WITH cells AS (
    SELECT
        *,
        (nc + nt) * control_users / (control_users + treatment_users) AS ec,
        (nc + nt) * treatment_users / (control_users + treatment_users) AS et
    FROM {{segment_counts}}
    JOIN {{pair_arms}} USING (experiment_id)
    WHERE dimension <> 'experiment_date' AND control_users > 0 AND treatment_users > 0
), tables AS (
    SELECT
        experiment_id,
        dimension,
        count(*) AS segments,
        sum((nc - ec) ** 2 / ec + (nt - et) ** 2 / et) AS chi_square,
        max(abs(nt / treatment_users - nc / control_users)) AS max_share_gap
    FROM cells
    GROUP BY ALL
), tails AS (
    SELECT *, {{chi_square_p: chi_square; segments - 1}} AS p_value FROM tables
)
SELECT
    experiment_id, dimension, segments, chi_square, p_value, max_share_gap,
    p_value >= 0.01 AS balanced
FROM tails
