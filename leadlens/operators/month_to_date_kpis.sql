SELECT count(*) AS leads,
       count(*) FILTER (WHERE was_handed_off) AS handed_off,
       CAST(coalesce(sum(coalesce(outbound_call_count, 0)), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(coalesce(conversation_count, 0)), 0) AS BIGINT) AS chats
FROM ($clean_leads)
WHERE day BETWEEN CAST(date_trunc('month', DATE '$as_of') AS DATE) AND DATE '$as_of'
