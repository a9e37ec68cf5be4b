SELECT l.lead_id, coalesce(nullif(l.odoo_lead_id, ''), '-') AS ref, l.source_label AS source, l.first_contact_at,
       h.change_id, h.changed_at AS handed_off_at, coalesce(nullif(h.odoo_salesperson, ''), '(sin asignar)') AS closer
FROM ($clean_leads) l
JOIN lead_changes h ON h.lead_id = l.lead_id AND h.op = 'upsert' AND h.was_handed_off
     AND h.changed_at BETWEEN l.first_contact_at AND l.first_contact_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY l.lead_id ORDER BY h.changed_at, h.change_id DESC) = 1
