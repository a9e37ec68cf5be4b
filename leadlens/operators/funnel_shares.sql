WITH f AS (
    SELECT count(*) AS leads,
           count(*) FILTER (WHERE disposition IS NULL) AS active,
           count(*) FILTER (WHERE was_handed_off) AS handed_off,
           count(*) FILTER (WHERE odoo_won) AS won,
           count(*) FILTER (WHERE disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS abandoned,
           count(*) FILTER (WHERE disposition = 'duplicate') AS duplicate
    FROM ($clean_leads)
), s AS (
    SELECT 1 AS position, 'leads' AS stage, leads AS n, leads AS total FROM f
    UNION ALL SELECT 2, 'active', active, leads FROM f
    UNION ALL SELECT 3, 'handed_off', handed_off, leads FROM f
    UNION ALL SELECT 4, 'won', won, leads FROM f
    UNION ALL SELECT 5, 'abandoned', abandoned, leads FROM f
    UNION ALL SELECT 6, 'duplicate', duplicate, leads FROM f
)
SELECT CAST(position AS BIGINT) AS position, stage, n AS leads,
       CASE WHEN total = 0 THEN 0
            ELSE CAST(floor(CAST(n AS DOUBLE) / total * 100 + 0.5) AS BIGINT) END AS pct
FROM s
