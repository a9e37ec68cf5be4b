SELECT lead_id, coalesce(source, '(sin fuente)') AS source,
       CAST(coalesce(conversation_count, 0) AS INTEGER) AS conversation_count,
       CAST(coalesce(outbound_call_count, 0) AS INTEGER) AS outbound_call_count
FROM ($clean_leads)
