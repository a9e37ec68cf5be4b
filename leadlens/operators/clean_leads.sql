-- Clean leads: every rule says no. With the local first-contact day and the source label.
SELECT * EXCLUDE (by_phone, by_name, by_email, by_contact_key, by_no_contact),
       CAST(timezone('$tz', first_contact_at) AS DATE) AS day,
       coalesce(source, '(sin fuente)') AS source_label
FROM ($test_record_rules)
WHERE NOT by_phone AND NOT by_name AND NOT by_email AND NOT by_contact_key AND NOT by_no_contact
