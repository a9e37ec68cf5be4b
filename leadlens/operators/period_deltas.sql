WITH h AS ($headline_kpis),
r AS (
    SELECT 'day' AS comparison, 'leads' AS metric, today_leads AS cur, yesterday_leads AS prev FROM h
    UNION ALL SELECT 'day', 'active', today_active, yesterday_active FROM h
    UNION ALL SELECT 'day', 'handed_off', today_handed_off, yesterday_handed_off FROM h
    UNION ALL SELECT 'day', 'abandoned', today_abandoned, yesterday_abandoned FROM h
    UNION ALL SELECT 'day', 'calls', today_calls, yesterday_calls FROM h
    UNION ALL SELECT 'day', 'chats', today_chats, yesterday_chats FROM h
    UNION ALL SELECT 'month', 'leads', mtd_leads, prev_month_leads FROM h
    UNION ALL SELECT 'month', 'handed_off', mtd_handed_off, prev_month_handed_off FROM h
    UNION ALL SELECT 'month', 'calls', mtd_calls, prev_month_calls FROM h
    UNION ALL SELECT 'month', 'chats', mtd_chats, prev_month_chats FROM h
),
p AS (
    SELECT comparison, metric, CAST(cur AS BIGINT) AS cur, CAST(prev AS BIGINT) AS prev,
           CASE WHEN prev = 0 THEN NULL
                ELSE CAST(floor(CAST(cur - prev AS DOUBLE) / prev * 100 + 0.5) AS BIGINT) END AS pct
    FROM r
),
d AS (
    SELECT *, CASE WHEN prev = 0 THEN (CASE WHEN cur > 0 THEN 'new' ELSE 'flat' END)
                   WHEN pct > 0 THEN 'up' WHEN pct < 0 THEN 'down' ELSE 'flat' END AS direction
    FROM p
)
SELECT comparison, metric, cur AS current, prev AS previous, pct AS pct_change, direction,
       CASE WHEN direction = 'new' THEN 'good'
            WHEN direction = 'flat' THEN 'neutral'
            WHEN direction = 'up' THEN (CASE WHEN metric = 'abandoned' THEN 'bad' ELSE 'good' END)
            ELSE (CASE WHEN metric = 'abandoned' THEN 'good' ELSE 'bad' END) END AS sentiment
FROM d
