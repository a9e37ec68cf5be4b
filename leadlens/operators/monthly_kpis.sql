WITH c AS ($clean_leads),
mo AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month,
           count(*) AS leads,
           count(*) FILTER (WHERE was_handed_off) AS handed_off,
           CAST(coalesce(sum(coalesce(outbound_call_count, 0)), 0) AS BIGINT) AS calls,
           CAST(coalesce(sum(coalesce(conversation_count, 0)), 0) AS BIGINT) AS chats
    FROM c WHERE day IS NOT NULL GROUP BY 1
)
SELECT a.month, strftime(a.month, '%m/%Y') AS label, a.leads, a.handed_off, a.calls, a.chats,
       CAST(floor(CAST(a.leads - p.leads AS DOUBLE) / p.leads * 100 + 0.5) AS BIGINT) AS leads_pct_change
FROM mo a LEFT JOIN mo p ON p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
