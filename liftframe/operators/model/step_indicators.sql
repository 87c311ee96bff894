SELECT DISTINCT
    event_id,
    user_id,
    (event_name IS NOT DISTINCT FROM 'session_start')::INT AS started_session,
    (event_name IS NOT DISTINCT FROM 'product_view')::INT AS viewed_product,
    (event_name IS NOT DISTINCT FROM 'add_to_cart')::INT AS added_to_cart,
    (event_name IS NOT DISTINCT FROM 'purchase')::INT AS purchased
FROM shop_events
