WITH c AS (
    SELECT * FROM lead_changes WHERE lead_id IN (SELECT lead_id FROM lead_report)
    QUALIFY row_number() OVER (PARTITION BY lead_id, changed_at ORDER BY change_id DESC) = 1
),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at) AS valid_to FROM c)
SELECT lead_id, changed_at AS valid_from, valid_to, change_id, disposition, was_handed_off, odoo_stage, odoo_probability,
       odoo_won, odoo_salesperson, conversation_count, outbound_call_count, last_activity_at
FROM n WHERE op = 'upsert'
UNION ALL
SELECT lead_id, first_contact_at, NULL, NULL, disposition, was_handed_off, odoo_stage, odoo_probability,
       odoo_won, odoo_salesperson, conversation_count, outbound_call_count, last_activity_at
FROM lead_report WHERE lead_id NOT IN (SELECT lead_id FROM lead_changes)
