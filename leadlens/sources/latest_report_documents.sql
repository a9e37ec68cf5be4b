-- Per local report day, the valid document with the greatest (committed_at, snapshot_id),
-- plus how many distinct documents that day had and how many were invalid.
WITH s AS (
    SELECT DISTINCT ON (snapshot_id) snapshot_id, committed_at, body,
           CAST(timezone('$tz', committed_at) AS DATE) AS report_date,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid
    FROM report_snapshots ORDER BY snapshot_id
),
w AS (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY committed_at DESC, snapshot_id DESC) AS rn
    FROM s WHERE valid
),
c AS (SELECT report_date, count(*) AS runs, count(*) FILTER (WHERE NOT valid) AS invalid FROM s GROUP BY report_date)
SELECT w.report_date, w.snapshot_id, w.committed_at, w.body, c.runs, c.invalid
FROM w JOIN c USING (report_date)
WHERE w.rn = 1
