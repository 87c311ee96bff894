-- Each raw data line with its fields f, its time and its status.
WITH feeds (feed, header, width, time_at) AS (
    VALUES
        ('users', 'user_id,signup_at,acquisition_channel,device,country', 5, 2),
        ('assignments', 'user_id,experiment_id,variant,assigned_at', 4, 4),
        ('events', 'event_id,user_id,session_id,event_name,event_at', 5, 5),
        ('orders', 'order_id,user_id,ordered_at,revenue', 4, 3)
), split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', repeat('("([^"]|"")*"|[^,"]*),', width)) AS intact,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS f
    FROM landing_lines
    LEFT JOIN feeds USING (feed)
    LEFT JOIN (SELECT file_name, line_text AS first_line FROM landing_lines WHERE line_no = 1)
        USING (file_name)
    WHERE line_no <> 1
), timed AS (
    SELECT
        *,
        CASE
            WHEN f[time_at] NOT LIKE '0000%' AND regexp_full_match(
                f[time_at],
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
            )
            THEN {{utc_time: try_cast(f[time_at] AS TIMESTAMPTZ)}}
        END AS happened_at,
        if(feed = 'events', ltrim(f[1], '0'), f[1]) AS line_key
    FROM split
), checked AS (
    SELECT
        *,
        CASE
            WHEN NOT coalesce(first_line = header, false) THEN 'bad_header'
            WHEN NOT coalesce(intact, false) THEN 'malformed'
            WHEN f[time_at] IS NOT NULL AND happened_at IS NULL
                OR feed = 'events' AND NOT regexp_full_match(f[1], '\d{1,18}')
                OR feed = 'orders' AND NOT regexp_full_match(f[4], '-?\d{1,16}(\.\d{1,2})?')
                THEN 'bad_value'
            WHEN feed <> 'assignments' AND f[1] IS NULL THEN 'missing_key'
        END AS fault
    FROM timed
)
SELECT
    line_id, feed, f, happened_at,
    coalesce(fault, if(
        feed <> 'assignments' AND line_id > min(line_id) OVER (PARTITION BY feed, line_key, fault),
        'duplicate_key',
        'loaded'
    )) AS status
FROM checked
