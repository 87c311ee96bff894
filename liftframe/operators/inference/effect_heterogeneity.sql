WITH weighted AS (
    SELECT
        *,
        (xc + 1) / (nc + 2) AS pc, (xt + 1) / (nt + 2) AS pt,
        1 / (pc * (1 - pc) / nullif(nc, 0) + pt * (1 - pt) / nullif(nt, 0)) AS w
    FROM {{segment_counts}}
), tests AS (
    SELECT
        experiment_id, dimension, count(w) AS segments, count(*) - segments AS skipped_segments,
        if(segments > 1, greatest(0, sum(w * lift * lift) - sum(w * lift) ** 2 / sum(w)), NULL)
            AS q_statistic,
        if(segments > 1, greatest(0, 1 - (segments - 1) / q_statistic), NULL) AS i_squared
    FROM weighted
    GROUP BY experiment_id, dimension
)
SELECT *, p_value < 0.05 AS heterogeneous
FROM (
    SELECT *, if(segments > 1, {{chi_square_p: q_statistic; segments - 1}}, NULL) AS p_value
    FROM tests
)
