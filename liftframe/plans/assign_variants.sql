SELECT DISTINCT
    user_id,
    'next_checkout_test' AS experiment_id,
    if(bucket < 5000, 'control', 'treatment') AS variant,
    {{utc_time: signup_at}} AS assigned_at,
    bucket::INT AS bucket
FROM (
    SELECT *, ('0x' || md5('next_checkout_test:' || user_id)[:8])::BIGINT % 10000 AS bucket
    FROM shop_users
)
