-- The units of the two arms, marked c for control and t for treatment.
SELECT *, variant = 'control' AS c, variant = 'treatment' AS t
FROM {{units}}
WHERE variant IN ('control', 'treatment')
