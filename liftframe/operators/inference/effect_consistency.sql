SELECT
    experiment_id,
    dimension,
    absolute_lift AS overall_lift,
    count(lift) AS segments,
    count(*) FILTER (sign(lift) = sign(absolute_lift)) AS agreeing,
    min(lift) AS min_lift,
    max(lift) AS max_lift,
    segments > 0 AND agreeing = segments AS consistent
FROM {{segment_counts}}
JOIN {{conversion_lift}} USING (experiment_id)
WHERE dimension <> 'country' AND absolute_lift IS NOT NULL
GROUP BY experiment_id, dimension, absolute_lift
