SELECT
    experiment_id,
    user_id,
    if(count(DISTINCT variant) > 1, 'conflicting', 'repeated') AS violation,
    count(*) AS assignment_rows,
    count(DISTINCT variant) AS variants
FROM shop_assignments
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION
SELECT NULL, user_id, 'unassigned', 0, 0 FROM shop_users ANTI JOIN shop_assignments USING (user_id)
