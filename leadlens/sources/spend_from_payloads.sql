SELECT fetch_id, source, campaign_id, fetched_at, spend FROM ($payload_checks)
