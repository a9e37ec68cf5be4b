WITH r AS ($latest_report_documents),
c AS (SELECT n.*, l.day FROM ($lead_changes_merge) n JOIN ($clean_leads) l USING (lead_id)),
b AS (
    SELECT report_date AS t, CAST(date_trunc('month', report_date) AS DATE) AS m,
           CAST(date_trunc('month', report_date) - INTERVAL 1 MONTH AS DATE) AS pm, CAST(report_date - INTERVAL 1 MONTH AS DATE) AS t1m
    FROM r
),
n AS (SELECT t, $headline_measures FROM b LEFT JOIN c ON c.day BETWEEN b.pm AND b.t GROUP BY t, m, pm, t1m),
u AS (UNPIVOT n ON COLUMNS(* EXCLUDE t) INTO NAME measure VALUE "current"),
k AS (
    SELECT *, CASE WHEN measure LIKE 'today_%' THEN 'hoy' WHEN measure LIKE 'yesterday_%' THEN 'ayer' WHEN measure LIKE 'mtd_%' THEN 'mtd' ELSE 'pm_full' END AS part,
           regexp_replace(measure, '^(today|yesterday|mtd|prev_month)_', '') AS name
    FROM u
),
p AS (
    SELECT t AS report_date, measure,
           CASE WHEN measure = 'prev_month_same_span_leads' THEN CAST(json_extract(body, '$$.pm_mtd_leads') AS BIGINT)
                ELSE CAST(json_extract(body, '$$.' || part || '.' || CASE name WHEN 'active' THEN 'activos' WHEN 'handed_off' THEN 'ventas'
                    WHEN 'calls' THEN 'llamadas' WHEN 'abandoned' THEN 'abandono' ELSE name END) AS BIGINT) END AS published,
           "current"
    FROM k JOIN r ON r.report_date = k.t
)
SELECT report_date, measure, published, "current", "current" - published AS difference FROM p
