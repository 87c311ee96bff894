WITH population AS (
    SELECT user_id, purchased, unnest(range(1, 101))::INT AS split_no
    FROM {{event_flags}}
    SEMI JOIN shop_users USING (user_id)
), counts AS (
    SELECT
        split_no,
        count(*) FILTER (bucket < 5000) AS control_users,
        count(*) FILTER (bucket >= 5000) AS treatment_users,
        count(*) FILTER (bucket < 5000 AND purchased = 1) AS control_conversions,
        count(*) FILTER (bucket >= 5000 AND purchased = 1) AS treatment_conversions,
        {{pooled_z: control_conversions; control_users; treatment_conversions; treatment_users}}
            AS z_score
    FROM (
        SELECT *, ('0x' || md5('aa_' || split_no || ':' || user_id)[:8])::BIGINT % 10000 AS bucket
        FROM population
    )
    GROUP BY split_no
)
SELECT *, coalesce({{two_sided_p: z_score}} < 0.05, false) AS significant FROM counts
