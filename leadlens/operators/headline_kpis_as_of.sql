-- Every reporting moment is compared with every state, each on its own.
WITH c AS (SELECT lead_id, first_contact_at, day FROM ($clean_leads)),
b AS (
    SELECT CAST(range AS DATE) AS t, timezone('UTC', range + INTERVAL 15 HOUR) AS moment,
           CAST(date_trunc('month', range) AS DATE) AS m, CAST(date_trunc('month', range) - INTERVAL 1 MONTH AS DATE) AS pm,
           CAST(range - INTERVAL 1 MONTH AS DATE) AS t1m
    FROM range(TIMESTAMP '2025-06-01', TIMESTAMP '2026-06-01', INTERVAL 1 DAY)
),
s AS (
    SELECT c.day, b.t, false AS unknown, disposition, was_handed_off, outbound_call_count, conversation_count
    FROM ($lead_state_history) h JOIN c USING (lead_id)
    JOIN b ON first_contact_at <= moment AND valid_from <= moment AND (valid_to IS NULL OR valid_to > moment) AND c.day >= b.pm
    UNION ALL
    SELECT c.day, b.t, true, '', NULL, NULL, NULL
    FROM c JOIN (SELECT lead_id, min(changed_at) AS changed FROM lead_changes GROUP BY lead_id) f USING (lead_id)
    JOIN b ON first_contact_at <= moment AND changed > moment AND c.day >= b.pm
)
SELECT t AS as_of, $headline_measures, count(*) FILTER (WHERE unknown) AS unknown
FROM b LEFT JOIN s USING (t) GROUP BY t, m, pm, t1m
