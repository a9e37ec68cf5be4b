WITH t AS (
    SELECT
        count(*) FILTER (WHERE first_contact_at IS NULL) AS first_contact_null,
        count(*) FILTER (WHERE last_activity_at < first_contact_at) AS activity_before_first_contact,
        count(*) FILTER (WHERE CAST(timezone('$tz', first_contact_at) AS DATE) > DATE '$as_of') AS future_first_contact,
        count(*) FILTER (WHERE odoo_probability < 0 OR odoo_probability > 100) AS probability_out_of_range,
        count(*) FILTER (WHERE conversation_count < 0 OR outbound_call_count < 0) AS negative_counter,
        count(*) FILTER (WHERE disposition IS NOT NULL AND disposition NOT IN
            ('no_answer', 'not_interested', 'spam', 'other', 'duplicate', 'won', 'lost', 'contactar_despues')) AS disposition_off_list,
        count(*) FILTER (WHERE source IS NULL OR source = '') AS source_null_or_empty,
        count(*) FILTER (WHERE source IS NOT NULL AND source <> ''
            AND (source <> lower(trim(source)) OR regexp_matches(source, '[^a-z0-9_]'))) AS source_not_canonical
    FROM lead_report
)
SELECT 'first_contact_null' AS "check", first_contact_null AS rows FROM t
UNION ALL SELECT 'activity_before_first_contact', activity_before_first_contact FROM t
UNION ALL SELECT 'future_first_contact', future_first_contact FROM t
UNION ALL SELECT 'probability_out_of_range', probability_out_of_range FROM t
UNION ALL SELECT 'negative_counter', negative_counter FROM t
UNION ALL SELECT 'disposition_off_list', disposition_off_list FROM t
UNION ALL SELECT 'source_null_or_empty', source_null_or_empty FROM t
UNION ALL SELECT 'source_not_canonical', source_not_canonical FROM t
