WITH missing AS (
    SELECT experiment_id, unnest(['control', 'treatment']) AS variant FROM shop_assignments
    EXCEPT
    SELECT experiment_id, variant FROM {{units}}
)
SELECT experiment_id, variant, count(assigned.variant) AS assigned_rows
FROM missing
LEFT JOIN (SELECT DISTINCT * FROM shop_assignments) assigned USING (experiment_id, variant)
GROUP BY ALL
