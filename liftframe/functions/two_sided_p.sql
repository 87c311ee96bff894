-- Both normal tails beyond a z-score: Taylor's series near zero, Craig's integral elsewhere.
CASE
    WHEN abs($1) < 1 THEN 1 - sqrt(2 / pi()) * list_sum([
        (-0.5) ** term * abs($1) ** (2 * term + 1) / (gamma(term + 1) * (2 * term + 1))
        FOR term IN range(20)
    ])
    ELSE list_sum([
        exp(-0.5 * ($1 / sin((term + 0.5) * pi() / 800)) ** 2) FOR term IN range(400)
    ]) / 400
END
