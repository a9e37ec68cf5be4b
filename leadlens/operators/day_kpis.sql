WITH c AS ($clean_leads),
p AS (SELECT 'today' AS period, DATE '$as_of' AS d UNION ALL SELECT 'yesterday', DATE '$as_of' - 1)
SELECT p.period,
       count(c.lead_id) AS leads,
       count(c.lead_id) FILTER (WHERE c.disposition IS NULL) AS active,
       count(*) FILTER (WHERE c.was_handed_off) AS handed_off,
       CAST(coalesce(sum(coalesce(c.outbound_call_count, 0)), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(coalesce(c.conversation_count, 0)), 0) AS BIGINT) AS chats,
       count(*) FILTER (WHERE c.disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS abandoned
FROM p LEFT JOIN c ON c.day = p.d
GROUP BY p.period
