WITH counts AS (
    SELECT
        experiment_id,
        count(*) FILTER (c) AS nc, count(*) FILTER (c AND purchased = 1) AS xc,
        count(*) FILTER (t) AS nt, count(*) FILTER (t AND purchased = 1) AS xt,
        count(bot) FILTER (c) AS bc, count(bot) FILTER (c AND purchased = 1) AS yc,
        count(bot) FILTER (t) AS bt, count(bot) FILTER (t AND purchased = 1) AS yt
    FROM {{arm_units}}
    LEFT JOIN (
        SELECT user_id, true AS bot
        FROM {{bot_users}}
        WHERE peak_per_minute > 20 OR peak_per_day > 100
    ) USING (user_id)
    GROUP BY experiment_id
)
SELECT
    experiment_id,
    bc AS control_bots,
    bt AS treatment_bots,
    xt / nt - xc / nc AS lift_all,
    {{pooled_z: xc; nc; xt; nt}} AS z_all,
    (xt - yt) / nullif(nt - bt, 0) - (xc - yc) / nullif(nc - bc, 0) AS lift_human,
    {{pooled_z: xc - yc; nc - bc; xt - yt; nt - bt}} AS z_human
FROM counts
WHERE nc > 0 AND nt > 0
