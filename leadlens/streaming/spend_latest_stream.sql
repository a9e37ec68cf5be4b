SELECT campaign_id, source, fetch_id, fetched_at, spend FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ($payload_checks) WHERE spend IS NOT NULL
) WHERE rn = 1
