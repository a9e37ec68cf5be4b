WITH d AS (
    SELECT change_id, count(*) AS copies, max(lead_id) AS lead_id, max(op) AS op,
           bool_or(ingested_at > changed_at + INTERVAL 1 HOUR) AS late
    FROM lead_changes GROUP BY change_id
),
k AS (SELECT d.*, d.lead_id IN (SELECT lead_id FROM lead_report) AS known FROM d)
SELECT CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS changes,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE NOT known) AS orphans,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(*) FILTER (WHERE late) AS late,
       count(DISTINCT lead_id) FILTER (WHERE known) AS leads_changed
FROM k
