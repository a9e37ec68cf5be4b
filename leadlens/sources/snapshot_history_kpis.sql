SELECT report_date, snapshot_id,
       CAST(json_extract(body, '$$.hoy.leads') AS BIGINT) AS today_leads,
       CAST(json_extract(body, '$$.hoy.ventas') AS BIGINT) AS today_handed_off,
       CAST(json_extract(body, '$$.mtd.leads') AS BIGINT) AS mtd_leads,
       CAST(json_extract(body, '$$.mtd.ventas') AS BIGINT) AS mtd_handed_off,
       CAST(json_extract(body, '$$.pm_full.leads') AS BIGINT) AS prev_month_leads,
       CAST(json_extract(body, '$$.funnel.leads') AS BIGINT) AS funnel_leads,
       CAST(json_extract(body, '$$.funnel.ventas') AS BIGINT) AS funnel_handed_off,
       CAST(json_extract(body, '$$.funnel.ganados') AS BIGINT) AS funnel_won,
       coalesce(CAST(json_extract(body, '$$.hot.p50') AS BIGINT), 0) AS hot_50,
       CAST(json_extract_string(body, '$$.meta.cpl') AS DECIMAL(18, 2)) AS meta_cpl
FROM ($latest_report_documents)
