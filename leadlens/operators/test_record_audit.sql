WITH quarantined AS ($test_record_quarantine),
totals AS (SELECT count(*) AS dropped, (SELECT count(*) FROM lead_report) - count(*) AS kept FROM quarantined)
SELECT replace(rule, 'rule_', '') AS rule, count(*) FILTER (WHERE hit) AS rows, any_value(dropped) AS dropped, any_value(kept) AS kept
FROM (UNPIVOT (SELECT rule_phone, rule_name, rule_email, rule_contact_key, rule_no_contact, null_only FROM quarantined) ON COLUMNS(*) INTO NAME rule VALUE hit)
CROSS JOIN totals
GROUP BY rule
