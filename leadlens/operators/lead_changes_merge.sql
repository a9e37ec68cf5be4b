WITH ch AS (SELECT DISTINCT * FROM lead_changes),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
    ) WHERE rn = 1
)
SELECT l.lead_id, l.first_contact_at,
       CASE WHEN w.lead_id IS NULL THEN l.last_activity_at ELSE w.last_activity_at END AS last_activity_at,
       l.customer_name, l.customer_phone, l.customer_email, l.contact_key, l.source,
       CASE WHEN w.lead_id IS NULL THEN l.disposition ELSE w.disposition END AS disposition,
       CASE WHEN w.lead_id IS NULL THEN l.was_handed_off ELSE w.was_handed_off END AS was_handed_off,
       l.ai_handled,
       CASE WHEN w.lead_id IS NULL THEN l.conversation_count ELSE w.conversation_count END AS conversation_count,
       CASE WHEN w.lead_id IS NULL THEN l.outbound_call_count ELSE w.outbound_call_count END AS outbound_call_count,
       l.odoo_lead_id,
       CASE WHEN w.lead_id IS NULL THEN l.odoo_stage ELSE w.odoo_stage END AS odoo_stage,
       CASE WHEN w.lead_id IS NULL THEN l.odoo_probability ELSE w.odoo_probability END AS odoo_probability,
       CASE WHEN w.lead_id IS NULL THEN l.odoo_won ELSE w.odoo_won END AS odoo_won,
       CASE WHEN w.lead_id IS NULL THEN l.odoo_salesperson ELSE w.odoo_salesperson END AS odoo_salesperson
FROM lead_report l LEFT JOIN w ON w.lead_id = l.lead_id
WHERE w.lead_id IS NULL OR w.op <> 'delete'
