WITH p AS ($payload_checks),
d AS (SELECT *, CAST(timezone('$tz', fetched_at) AS DATE) AS day FROM p),
a AS (SELECT campaign_id, day, count(DISTINCT fetch_id) AS fetches FROM d GROUP BY campaign_id, day),
best AS (
    SELECT campaign_id, day, source, spend,
           row_number() OVER (PARTITION BY campaign_id, day ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM d WHERE spend IS NOT NULL
),
b AS (SELECT * FROM best WHERE rn = 1)
SELECT b.campaign_id, b.day, b.source, CAST(b.spend AS DECIMAL(18, 2)) AS lifetime,
       CAST(b.spend - lag(b.spend) OVER (PARTITION BY b.campaign_id ORDER BY b.day) AS DECIMAL(18, 2)) AS daily_spend,
       a.fetches
FROM b JOIN a USING (campaign_id, day)
