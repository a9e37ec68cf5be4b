WITH c AS ($clean_leads),
b AS (
    SELECT DATE '$as_of' AS t,
           CAST(date_trunc('month', DATE '$as_of') AS DATE) AS m,
           CAST(date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH AS DATE) AS pm,
           CAST(DATE '$as_of' - INTERVAL 1 MONTH AS DATE) AS t1m
)
SELECT lead_id, day,
       coalesce(day = t, false) AS in_today,
       coalesce(day = t - 1, false) AS in_yesterday,
       coalesce(day BETWEEN m AND t, false) AS in_mtd,
       coalesce(day BETWEEN pm AND m - 1, false) AS in_prev_month,
       coalesce(day BETWEEN pm AND t1m, false) AS in_prev_month_same_span,
       coalesce(day >= m, false) AS in_month_open,
       coalesce(day >= t - 20, false) AS in_trailing_21,
       coalesce(day >= t - 6, false) AS in_trailing_7
FROM c, b
