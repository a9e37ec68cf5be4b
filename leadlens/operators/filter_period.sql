WITH c AS ($clean_leads),
b AS (
    SELECT DATE '$as_of' AS t,
           CAST(date_trunc('month', DATE '$as_of') AS DATE) AS m,
           CAST(date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH AS DATE) AS pm,
           CAST(DATE '$as_of' - INTERVAL 1 MONTH AS DATE) AS t1m
),
p AS (
    SELECT 'today' AS period, t AS lo, t AS hi FROM b
    UNION ALL SELECT 'yesterday', t - 1, t - 1 FROM b
    UNION ALL SELECT 'mtd', m, t FROM b
    UNION ALL SELECT 'prev_month', pm, m - 1 FROM b
    UNION ALL SELECT 'prev_month_same_span', pm, t1m FROM b
    UNION ALL SELECT 'month_open', m, NULL FROM b
    UNION ALL SELECT 'trailing_21', t - 20, NULL FROM b
    UNION ALL SELECT 'trailing_7', t - 6, NULL FROM b
)
SELECT p.period, c.lead_id
FROM c JOIN p ON c.day >= p.lo AND (p.hi IS NULL OR c.day <= p.hi)
