-- Each user's earliest valid assignment per experiment; control sorts first on a tie.
SELECT *
FROM shop_assignments
WHERE user_id IS NOT NULL AND assigned_at IS NOT NULL AND variant IN ('control', 'treatment')
QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY assigned_at, variant) = 1
