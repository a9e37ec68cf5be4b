SELECT CAST(date_trunc('month', day) AS DATE) AS month, source_label AS source,
       count(*) AS leads,
       count(*) FILTER (WHERE disposition IS NULL) AS active,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       count(*) FILTER (WHERE odoo_won) AS won
FROM ($clean_leads)
WHERE day IS NOT NULL
GROUP BY 1, 2
