-- A ratio to some places, halves away from zero, in integer arithmetic.
sign($1) * ((2 * abs($1 * 100)::HUGEINT * (10 ** $3)::HUGEINT + 100 * $2) // nullif(200 * $2, 0))
    / 10 ** $3
