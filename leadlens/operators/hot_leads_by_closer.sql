SELECT coalesce(nullif(odoo_salesperson, ''), '(sin asignar)') AS closer,
       count(*) AS leads,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       count(*) FILTER (WHERE odoo_probability >= 50) AS hot_50,
       count(*) FILTER (WHERE odoo_probability >= 70) AS hot_70,
       count(*) FILTER (WHERE odoo_won) AS won
FROM ($clean_leads)
GROUP BY 1
