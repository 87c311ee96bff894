SELECT * REPLACE ({{utc_time: assigned_at}} AS assigned_at)
FROM shop_assignments
WHERE variant IS DISTINCT FROM 'control' AND variant IS DISTINCT FROM 'treatment'
