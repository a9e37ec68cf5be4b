WITH c AS ($clean_leads),
b AS (
    SELECT DATE '$as_of' AS t,
           CAST(date_trunc('month', DATE '$as_of') AS DATE) AS m,
           CAST(date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH AS DATE) AS pm,
           CAST(DATE '$as_of' - INTERVAL 1 MONTH AS DATE) AS t1m
)
SELECT strftime(t, '%d/%m/%Y') AS today_label,
       strftime(m, '%m/%Y') AS month_label,
       strftime(pm, '%m/%Y') AS prev_month_label,
       count(*) FILTER (WHERE day = t) AS today_leads,
       count(*) FILTER (WHERE day = t AND disposition IS NULL) AS today_active,
       count(*) FILTER (WHERE day = t AND was_handed_off) AS today_handed_off,
       CAST(coalesce(sum(coalesce(outbound_call_count, 0)) FILTER (WHERE day = t), 0) AS BIGINT) AS today_calls,
       CAST(coalesce(sum(coalesce(conversation_count, 0)) FILTER (WHERE day = t), 0) AS BIGINT) AS today_chats,
       count(*) FILTER (WHERE day = t AND disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS today_abandoned,
       count(*) FILTER (WHERE day = t - 1) AS yesterday_leads,
       count(*) FILTER (WHERE day = t - 1 AND disposition IS NULL) AS yesterday_active,
       count(*) FILTER (WHERE day = t - 1 AND was_handed_off) AS yesterday_handed_off,
       CAST(coalesce(sum(coalesce(outbound_call_count, 0)) FILTER (WHERE day = t - 1), 0) AS BIGINT) AS yesterday_calls,
       CAST(coalesce(sum(coalesce(conversation_count, 0)) FILTER (WHERE day = t - 1), 0) AS BIGINT) AS yesterday_chats,
       count(*) FILTER (WHERE day = t - 1 AND disposition IN ('no_answer', 'not_interested', 'spam', 'other')) AS yesterday_abandoned,
       count(*) FILTER (WHERE day BETWEEN m AND t) AS mtd_leads,
       count(*) FILTER (WHERE day BETWEEN m AND t AND was_handed_off) AS mtd_handed_off,
       CAST(coalesce(sum(coalesce(outbound_call_count, 0)) FILTER (WHERE day BETWEEN m AND t), 0) AS BIGINT) AS mtd_calls,
       CAST(coalesce(sum(coalesce(conversation_count, 0)) FILTER (WHERE day BETWEEN m AND t), 0) AS BIGINT) AS mtd_chats,
       count(*) FILTER (WHERE day BETWEEN pm AND m - 1) AS prev_month_leads,
       count(*) FILTER (WHERE day BETWEEN pm AND m - 1 AND was_handed_off) AS prev_month_handed_off,
       CAST(coalesce(sum(coalesce(outbound_call_count, 0)) FILTER (WHERE day BETWEEN pm AND m - 1), 0) AS BIGINT) AS prev_month_calls,
       CAST(coalesce(sum(coalesce(conversation_count, 0)) FILTER (WHERE day BETWEEN pm AND m - 1), 0) AS BIGINT) AS prev_month_chats,
       count(*) FILTER (WHERE day BETWEEN pm AND t1m) AS prev_month_same_span_leads
FROM b LEFT JOIN c ON true
GROUP BY t, m, pm, t1m
