WITH f AS (
    SELECT source_label AS source,
           count(*) FILTER (WHERE true) AS total,
           count(*) FILTER (WHERE ai) AS ai,
           count(*) FILTER (WHERE NOT ai) AS no_ai,
           count(*) FILTER (WHERE ai AND bucket = 'active') AS ai_active,
           count(*) FILTER (WHERE ai AND bucket = 'abandoned') AS ai_abandoned,
           count(*) FILTER (WHERE ai AND bucket = 'duplicate') AS ai_duplicate,
           count(*) FILTER (WHERE NOT ai AND bucket = 'active') AS no_ai_active,
           count(*) FILTER (WHERE NOT ai AND bucket = 'abandoned') AS no_ai_abandoned,
           count(*) FILTER (WHERE NOT ai AND bucket = 'duplicate') AS no_ai_duplicate,
           count(*) FILTER (WHERE active AND calls > 0) AS call,
           count(*) FILTER (WHERE active AND calls = 0) AS chat,
           count(*) FILTER (WHERE active AND calls > 0 AND was_handed_off = true) AS call_assigned,
           count(*) FILTER (WHERE active AND calls > 0 AND was_handed_off = false) AS call_unassigned,
           count(*) FILTER (WHERE active AND calls = 0 AND was_handed_off = true) AS chat_assigned,
           count(*) FILTER (WHERE active AND calls = 0 AND was_handed_off = false) AS chat_unassigned
    FROM (SELECT *, coalesce(ai_handled, false) AS ai,
               CASE WHEN disposition IS NULL THEN 'active' WHEN disposition = 'duplicate' THEN 'duplicate' ELSE 'abandoned' END AS bucket,
               disposition IS NULL AS active, coalesce(outbound_call_count, 0) AS calls
        FROM ($clean_leads)) x
    WHERE day >= DATE '$as_of' - 6
    GROUP BY source_label
)
SELECT row_number() OVER (ORDER BY total DESC, source ASC) AS position, source, total, ai, no_ai, ai_active, ai_abandoned, ai_duplicate, no_ai_active, no_ai_abandoned, no_ai_duplicate, call, chat, call_assigned, call_unassigned, chat_assigned, chat_unassigned
FROM f
