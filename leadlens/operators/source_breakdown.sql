WITH s AS (
    SELECT source_label AS source,
           count(*) FILTER (WHERE day >= CAST(date_trunc('month', DATE '$as_of') AS DATE)) AS month_leads,
           count(*) FILTER (WHERE day >= CAST(date_trunc('month', DATE '$as_of') AS DATE) AND disposition IS NULL) AS month_active,
           count(*) FILTER (WHERE day >= CAST(date_trunc('month', DATE '$as_of') AS DATE) AND was_handed_off) AS month_handed_off,
           count(*) AS total
    FROM ($clean_leads)
    GROUP BY source_label
)
SELECT row_number() OVER (ORDER BY total DESC, source ASC) AS position, source,
       month_leads, month_active, month_handed_off, total
FROM s
