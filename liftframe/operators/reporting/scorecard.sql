SELECT
    experiment_id,
    variant,
    upper(variant[:1]) || variant[2:] AS variant_label,
    format('{:,}', s.users) AS users,
    format('{:,}', s.purchasers) AS purchasers,
    format('{:.2f}%', 100 * conversion_rate) AS conversion,
    format('${:,}', floor(s.revenue + 0.5)::BIGINT) AS revenue,
    format('${:.2f}', s.revenue_per_user) AS revenue_per_user,
    format('${:.2f}', s.average_order_value) AS average_order_value
FROM {{experiment_summary}} s
