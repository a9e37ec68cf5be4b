SELECT lead_id, source,
       by_phone IS TRUE AS rule_phone, by_name IS TRUE AS rule_name, by_email IS TRUE AS rule_email,
       by_contact_key IS TRUE AS rule_contact_key, by_no_contact IS TRUE AS rule_no_contact,
       NOT (rule_phone OR rule_name OR rule_email OR rule_contact_key OR rule_no_contact) AS null_only
FROM ($test_record_rules)
WHERE (NOT by_phone AND NOT by_name AND NOT by_email AND NOT by_contact_key AND NOT by_no_contact) IS NOT TRUE
