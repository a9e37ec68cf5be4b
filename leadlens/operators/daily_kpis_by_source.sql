SELECT day, source_label AS source,
       count(*) AS leads,
       count(*) FILTER (WHERE disposition IS NULL) AS active,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       CAST(coalesce(sum(coalesce(outbound_call_count, 0)), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(coalesce(conversation_count, 0)), 0) AS BIGINT) AS chats,
       count(*) FILTER (WHERE disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS abandoned
FROM ($clean_leads)
WHERE day IS NOT NULL
GROUP BY day, source_label
