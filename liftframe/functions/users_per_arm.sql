-- The arm size for a baseline and an absolute effect, at two-sided alpha 0.05 and power 0.80.
CASE WHEN $1 > 0 AND $1 + $2 < 1 THEN ceil((
    1.959963984540054 * sqrt(2 * ($1 + $2 / 2) * (1 - $1 - $2 / 2))
    + 0.8416212335729143 * sqrt($1 * (1 - $1) + ($1 + $2) * (1 - $1 - $2))
) ** 2 / $2 ** 2)::BIGINT END
