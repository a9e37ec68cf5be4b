WITH c AS ($clean_leads),
d AS (
    SELECT CAST(x AS DATE) AS as_of
    FROM range(DATE '2025-06-01', DATE '2026-05-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)
),
b AS (
    SELECT as_of,
           CAST(date_trunc('month', as_of) AS DATE) AS m,
           CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS pm,
           CAST(as_of - INTERVAL 1 MONTH AS DATE) AS t1m
    FROM d
)
SELECT b.as_of,
       count(c.lead_id) FILTER (WHERE c.day = b.as_of) AS today_leads,
       count(c.lead_id) FILTER (WHERE c.day = b.as_of AND c.was_handed_off) AS today_handed_off,
       count(c.lead_id) FILTER (WHERE c.day = b.as_of - 1) AS yesterday_leads,
       count(c.lead_id) FILTER (WHERE c.day BETWEEN b.m AND b.as_of) AS mtd_leads,
       count(c.lead_id) FILTER (WHERE c.day BETWEEN b.m AND b.as_of AND c.was_handed_off) AS mtd_handed_off,
       CAST(coalesce(sum(coalesce(c.outbound_call_count, 0)) FILTER (WHERE c.day BETWEEN b.m AND b.as_of), 0) AS BIGINT) AS mtd_calls,
       CAST(coalesce(sum(coalesce(c.conversation_count, 0)) FILTER (WHERE c.day BETWEEN b.m AND b.as_of), 0) AS BIGINT) AS mtd_chats,
       count(c.lead_id) FILTER (WHERE c.day BETWEEN b.pm AND b.m - 1) AS prev_month_leads,
       count(c.lead_id) FILTER (WHERE c.day BETWEEN b.pm AND b.t1m) AS prev_month_same_span_leads
FROM b LEFT JOIN c ON c.day BETWEEN b.pm AND b.as_of
GROUP BY b.as_of
