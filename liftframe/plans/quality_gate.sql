SELECT *, violations = 0 AS passed
FROM (
    SELECT 'invalid_variant' AS check_name, count(*) AS violations FROM {{invalid_variants}}
    UNION ALL
    SELECT 'duplicate_user_id', count(*) FROM {{duplicate_keys}} WHERE table_name = 'shop_users'
    UNION ALL
    SELECT 'duplicate_event_id', count(*) FROM {{duplicate_keys}} WHERE table_name = 'shop_events'
    UNION ALL
    SELECT 'duplicate_order_id', count(*) FROM {{duplicate_keys}} WHERE table_name = 'shop_orders'
    UNION ALL
    SELECT 'repeated_assignment', count(*) FROM {{assignment_violations}} WHERE assignment_rows > 1
    UNION ALL
    SELECT 'unassigned_user', count(*) FROM {{assignment_violations}} WHERE assignment_rows = 0
    UNION ALL
    SELECT 'missing_variant', count(*) FROM {{missing_variants}}
)
