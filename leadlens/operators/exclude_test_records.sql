SELECT lead_id, first_contact_at, last_activity_at, customer_name, customer_phone, customer_email,
       contact_key, source, disposition, was_handed_off, ai_handled, conversation_count,
       outbound_call_count, odoo_lead_id, odoo_stage, odoo_probability, odoo_won, odoo_salesperson
FROM ($clean_leads)
