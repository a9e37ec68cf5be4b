SELECT lead_id,
       coalesce(nullif(odoo_lead_id, ''), '-') AS ref,
       strftime(day, '%d/%m') AS date_label,
       source_label AS source,
       coalesce(odoo_stage, '(sin etapa)') AS stage,
       coalesce(disposition, 'Activo') AS status,
       coalesce(CAST(round_even(odoo_probability, 0) AS INTEGER), 0) AS probability,
       coalesce(nullif(odoo_salesperson, ''), '(sin asignar)') AS closer
FROM ($clean_leads)
