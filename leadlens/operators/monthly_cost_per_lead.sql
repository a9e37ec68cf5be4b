WITH c AS ($campaign_daily_spend),
s AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, source,
           CAST(coalesce(sum(daily_spend), 0) AS DECIMAL(18, 2)) AS spend
    FROM c GROUP BY 1, 2
),
n AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, source, count(*) AS leads
    FROM ($clean_leads) WHERE day IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2
),
j AS (SELECT s.*, coalesce(n.leads, 0) AS leads, CAST(round(s.spend * 100) AS BIGINT) AS cents FROM s LEFT JOIN n USING (month, source))
SELECT month, source, spend, leads,
       CASE WHEN leads = 0 THEN NULL
            ELSE CAST(sign(cents) * ((2 * abs(cents) + leads) // (2 * leads)) / 100.0 AS DECIMAL(18, 2)) END AS cpl
FROM j
