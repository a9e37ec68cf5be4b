WITH lead_report AS ($lead_changes_merge)
SELECT count(*) AS leads,
       count(*) FILTER (WHERE disposition IS NULL) AS active,
       count(*) FILTER (WHERE disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS abandoned,
       count(*) FILTER (WHERE disposition = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       count(*) FILTER (WHERE odoo_won) AS won,
       count(*) FILTER (WHERE odoo_probability >= 50) AS hot_50,
       count(*) FILTER (WHERE odoo_probability >= 70) AS hot_70
FROM ($clean_leads)
