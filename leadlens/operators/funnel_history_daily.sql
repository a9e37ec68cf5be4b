-- Every day is compared with every state, each on its own.
WITH c AS (SELECT lead_id, first_contact_at FROM ($clean_leads)),
d AS (
    SELECT CAST(range AS DATE) AS day, timezone('$tz', range + INTERVAL 1 DAY) AS midnight
    FROM range(TIMESTAMP '2025-06-01', TIMESTAMP '2026-06-01', INTERVAL 1 DAY)
),
s AS (
    SELECT d.day, h.lead_id, false AS unknown, disposition, was_handed_off, odoo_won, odoo_probability
    FROM d JOIN ($lead_state_history) h ON (valid_from IS NULL OR valid_from < midnight) AND (valid_to IS NULL OR valid_to >= midnight)
    WHERE h.lead_id IN (SELECT lead_id FROM c)
    UNION ALL
    SELECT d.day, c.lead_id, true, '', NULL, NULL, NULL
    FROM c JOIN (SELECT lead_id, min(changed_at) AS changed FROM lead_changes GROUP BY lead_id) f USING (lead_id)
    JOIN d ON (first_contact_at IS NULL OR first_contact_at < midnight) AND changed >= midnight
)
SELECT d.day, count(lead_id) AS leads,
       count(lead_id) FILTER (WHERE disposition IS NULL) AS active,
       count(*) FILTER (WHERE disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS abandoned,
       count(*) FILTER (WHERE disposition = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE was_handed_off) AS handed_off, count(*) FILTER (WHERE odoo_won) AS won,
       count(*) FILTER (WHERE odoo_probability >= 50) AS hot_50, count(*) FILTER (WHERE odoo_probability >= 70) AS hot_70,
       count(*) FILTER (WHERE unknown) AS unknown
FROM d LEFT JOIN s USING (day) GROUP BY d.day
