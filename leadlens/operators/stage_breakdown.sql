SELECT coalesce(odoo_stage, '(sin etapa)') AS stage,
       coalesce(disposition, 'Activo') AS status,
       count(*) AS leads,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       avg(odoo_probability) AS avg_probability
FROM ($clean_leads)
GROUP BY 1, 2
