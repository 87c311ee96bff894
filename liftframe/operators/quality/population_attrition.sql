SELECT
    experiment_id,
    variant,
    count(*) AS assigned,
    count(*) FILTER (known IS NULL) AS unknown_user,
    count(*) FILTER (known AND purchased IS NULL) AS inactive,
    count(*) FILTER (known AND purchased IS NOT NULL) AS analysed,
    count(*) FILTER (known AND purchased = 1) AS purchasers,
    purchasers / nullif(analysed, 0) AS analysed_rate,
    purchasers / nullif(analysed + inactive, 0) AS rate_with_inactive
FROM (SELECT DISTINCT * FROM shop_assignments)
LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM shop_users) USING (user_id)
LEFT JOIN {{event_flags}} USING (user_id)
GROUP BY experiment_id, variant
