WITH s AS (
    SELECT source_label AS source, count(*) AS total FROM ($clean_leads) GROUP BY source_label
), d AS (SELECT CASE WHEN sum(total) = 0 THEN 1 ELSE sum(total) END AS denom FROM s)
SELECT source, total, CAST(floor(CAST(total AS DOUBLE) / denom * 100 + 0.5) AS BIGINT) AS pct
FROM s, d
