SELECT coalesce(nullif(odoo_salesperson, ''), '(sin asignar)') AS closer,
       CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS leads,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       count(*) FILTER (WHERE was_handed_off AND odoo_won) AS won_handed_off,
       count(*) FILTER (WHERE was_handed_off AND NOT coalesce(odoo_won, false) AND odoo_probability >= 50) AS hot_open,
       CASE WHEN count(*) FILTER (WHERE was_handed_off) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE was_handed_off AND odoo_won) AS DOUBLE)
                 / count(*) FILTER (WHERE was_handed_off) END AS win_rate
FROM ($clean_leads)
GROUP BY 1, 2
