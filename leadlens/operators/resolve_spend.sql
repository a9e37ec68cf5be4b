WITH p AS ($payload_checks),
v AS (
    SELECT * FROM p
    WHERE spend IS NOT NULL AND fetched_at < timezone('$tz', CAST(DATE '$as_of' + 1 AS TIMESTAMP))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
),
live AS (SELECT source, CAST(sum(spend) AS DECIMAL(18, 2)) AS live FROM ranked WHERE rn = 1 GROUP BY source)
SELECT coalesce(l.source, f.source) AS source,
       CAST(CASE WHEN l.live IS NOT NULL THEN l.live ELSE f.spend END AS DECIMAL(18, 2)) AS spend,
       CASE WHEN l.live IS NOT NULL THEN DATE '$as_of' ELSE f.updated END AS updated,
       l.live IS NOT NULL AS is_live
FROM live l FULL JOIN spend_fallback f ON l.source = f.source
