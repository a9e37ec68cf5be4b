WITH r AS ($resolve_spend),
n AS (SELECT source, count(*) AS leads FROM ($clean_leads) WHERE source IS NOT NULL GROUP BY source),
j AS (SELECT r.*, coalesce(n.leads, 0) AS leads, CAST(round(r.spend * 100) AS BIGINT) AS cents FROM r LEFT JOIN n USING (source))
SELECT source, spend, updated, leads,
       CASE WHEN leads = 0 THEN CAST(0 AS DECIMAL(18, 2))
            ELSE CAST(sign(cents) * ((2 * abs(cents) + leads) // (2 * leads)) / 100.0 AS DECIMAL(18, 2)) END AS cpl,
       is_live
FROM j
