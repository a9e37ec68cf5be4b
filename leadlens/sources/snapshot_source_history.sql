WITH d AS (SELECT report_date, body FROM ($latest_report_documents)),
e AS (
    SELECT report_date, json_extract(body, '$$.fuentes') AS f
    FROM d WHERE json_type(body, '$$.fuentes') = 'ARRAY'
),
u AS (
    SELECT report_date, i, json_extract(f, '$$[' || i || ']') AS r
    FROM e, range(CAST(json_array_length(f) AS BIGINT)) t(i)
)
SELECT report_date, i + 1 AS position,
       json_extract_string(r, '$$.fuente') AS source,
       CAST(json_extract(r, '$$.mtd') AS BIGINT) AS month_leads,
       CAST(json_extract(r, '$$.act') AS BIGINT) AS month_active,
       CAST(json_extract(r, '$$.ventas') AS BIGINT) AS month_handed_off,
       CAST(json_extract(r, '$$.total') AS BIGINT) AS total
FROM u
