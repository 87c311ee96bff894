-- The upper tail of a chi-square statistic with the given degrees of freedom.
CASE WHEN $1 = 0 THEN 1 ELSE
    if($2 % 2 = 1, {{two_sided_p: sqrt($1)}}, 0) + coalesce(list_sum([
        exp(k / 2 * ln($1 / 2) - $1 / 2 - lgamma(k / 2 + 1)) FOR k IN range($2 - 2, -1, -2)
    ]), 0)
END
