WITH c AS ($clean_leads),
l AS (
    SELECT count(*) AS leads,
           count(*) FILTER (WHERE source_label = 'meta_ad') AS paid,
           count(*) FILTER (WHERE disposition IS NULL) AS active_all_time,
           count(*) FILTER (WHERE day >= DATE '$as_of' - 6 AND disposition IS NULL AND coalesce(outbound_call_count, 0) > 0) AS called_7d,
           count(*) FILTER (WHERE day >= DATE '$as_of' - 6 AND disposition IS NULL AND was_handed_off = true) AS assigned_7d,
           count(*) FILTER (WHERE disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS abandoned,
           count(*) FILTER (WHERE odoo_probability >= 50) AS hot_50,
           count(*) FILTER (WHERE odoo_probability >= 70) AS hot_70,
           count(*) FILTER (WHERE odoo_won) AS won
    FROM c
),
k AS (SELECT cpl FROM ($cost_per_lead) WHERE source = 'meta_ad')
SELECT CAST(floor(CAST(paid AS DOUBLE) / (CASE WHEN leads = 0 THEN 1 ELSE leads END) * 100 + 0.5) AS BIGINT) AS paid_share,
       active_all_time, called_7d, assigned_7d,
       CASE WHEN leads = 0 THEN 0 ELSE CAST(floor(CAST(abandoned AS DOUBLE) / leads * 100 + 0.5) AS BIGINT) END AS abandonment_pct,
       hot_50, hot_70,
       coalesce((SELECT cpl FROM k), CAST(0 AS DECIMAL(18, 2))) AS cost_per_lead,
       won
FROM l
