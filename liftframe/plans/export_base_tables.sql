SELECT * FROM {{column_profile: 'shop_users'}}
UNION ALL SELECT * FROM {{column_profile: 'shop_assignments'}}
UNION ALL SELECT * FROM {{column_profile: 'shop_events'}}
UNION ALL SELECT * FROM {{column_profile: 'shop_orders'}}
