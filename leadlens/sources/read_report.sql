WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM report_snapshots ORDER BY snapshot_id),
v AS (
    SELECT * FROM s
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT snapshot_id, committed_at,
       CAST(try_strptime(json_extract_string(body, '$$.today_lbl'), '%d/%m/%Y') AS DATE) AS report_date,
       CAST(json_extract(body, '$$.hoy.leads') AS BIGINT) AS today_leads,
       CAST(json_extract(body, '$$.ayer.leads') AS BIGINT) AS yesterday_leads,
       CAST(json_extract(body, '$$.mtd.leads') AS BIGINT) AS mtd_leads,
       CAST(json_extract(body, '$$.pm_full.leads') AS BIGINT) AS prev_month_leads,
       CAST(json_extract(body, '$$.funnel.leads') AS BIGINT) AS funnel_leads,
       CAST(json_extract(body, '$$.funnel.ventas') AS BIGINT) AS funnel_handed_off,
       coalesce(CAST(json_extract(body, '$$.hot.p50') AS BIGINT), 0) AS hot_50,
       coalesce(CAST(json_extract(body, '$$.hot.p70') AS BIGINT), 0) AS hot_70,
       CAST(coalesce(json_array_length(body, '$$.fuentes'), 0) AS BIGINT) AS n_sources,
       CAST(coalesce(json_array_length(body, '$$.sankey'), 0) AS BIGINT) AS n_flow_sources,
       CAST(coalesce(json_array_length(body, '$$.detalle_nuevos'), 0) AS BIGINT) AS n_new,
       CAST(coalesce(json_array_length(body, '$$.detalle_ventas'), 0) AS BIGINT) AS n_handoffs,
       CAST(json_extract_string(body, '$$.meta.cpl') AS DECIMAL(18, 2)) AS meta_cpl,
       CAST(json_extract(body, '$$.meta.auto') AS BOOLEAN) AS meta_is_live
FROM v
