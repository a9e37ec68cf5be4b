WITH d AS (SELECT report_date, body FROM ($latest_report_documents)),
r AS (
    SELECT report_date, 'day' AS comparison, 'leads' AS metric, json_extract(body, '$$.hoy.leads') AS cur, json_extract(body, '$$.ayer.leads') AS prev FROM d
    UNION ALL SELECT report_date, 'day', 'active', json_extract(body, '$$.hoy.activos'), json_extract(body, '$$.ayer.activos') FROM d
    UNION ALL SELECT report_date, 'day', 'handed_off', json_extract(body, '$$.hoy.ventas'), json_extract(body, '$$.ayer.ventas') FROM d
    UNION ALL SELECT report_date, 'day', 'abandoned', json_extract(body, '$$.hoy.abandono'), json_extract(body, '$$.ayer.abandono') FROM d
    UNION ALL SELECT report_date, 'day', 'calls', json_extract(body, '$$.hoy.llamadas'), json_extract(body, '$$.ayer.llamadas') FROM d
    UNION ALL SELECT report_date, 'day', 'chats', json_extract(body, '$$.hoy.chats'), json_extract(body, '$$.ayer.chats') FROM d
    UNION ALL SELECT report_date, 'month', 'leads', json_extract(body, '$$.mtd.leads'), json_extract(body, '$$.pm_full.leads') FROM d
    UNION ALL SELECT report_date, 'month', 'handed_off', json_extract(body, '$$.mtd.ventas'), json_extract(body, '$$.pm_full.ventas') FROM d
    UNION ALL SELECT report_date, 'month', 'calls', json_extract(body, '$$.mtd.llamadas'), json_extract(body, '$$.pm_full.llamadas') FROM d
    UNION ALL SELECT report_date, 'month', 'chats', json_extract(body, '$$.mtd.chats'), json_extract(body, '$$.pm_full.chats') FROM d
),
p AS (
    SELECT report_date, comparison, metric,
           coalesce(CAST(cur AS BIGINT), 0) AS cur, coalesce(CAST(prev AS BIGINT), 0) AS prev
    FROM r
),
q AS (
    SELECT *, CASE WHEN prev = 0 THEN NULL
                   ELSE CAST(floor(CAST(cur - prev AS DOUBLE) / prev * 100 + 0.5) AS BIGINT) END AS pct
    FROM p
),
s AS (
    SELECT *, CASE WHEN prev = 0 THEN (CASE WHEN cur > 0 THEN 'new' ELSE 'flat' END)
                   WHEN pct > 0 THEN 'up' WHEN pct < 0 THEN 'down' ELSE 'flat' END AS direction
    FROM q
)
SELECT report_date, comparison, metric, cur AS current, prev AS previous, pct AS pct_change, direction,
       CASE WHEN direction = 'new' THEN 'good'
            WHEN direction = 'flat' THEN 'neutral'
            WHEN direction = 'up' THEN (CASE WHEN metric = 'abandoned' THEN 'bad' ELSE 'good' END)
            ELSE (CASE WHEN metric = 'abandoned' THEN 'good' ELSE 'bad' END) END AS sentiment
FROM s
