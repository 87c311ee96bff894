-- The pooled z-score, from control's hits and size and then treatment's.
CASE
    WHEN $2 = 0 OR $4 = 0 THEN NULL
    WHEN $1 + $3 IN (0, $2 + $4) THEN 0
    ELSE ($3 / $4 - $1 / $2)
        / sqrt(($1 + $3) / ($2 + $4) * (1 - ($1 + $3) / ($2 + $4)) * (1 / $2 + 1 / $4))
END
