SELECT lead_id,
       CASE WHEN disposition IS NULL THEN 'active'
            WHEN disposition IN ('no_answer', 'not_interested', 'spam', 'other') THEN 'abandoned'
            WHEN disposition = 'duplicate' THEN 'duplicate'
            ELSE 'unclassified' END AS outcome,
       CASE WHEN disposition IS NULL THEN 'active'
            WHEN disposition = 'duplicate' THEN 'duplicate'
            ELSE 'abandoned' END AS flow_bucket
FROM ($clean_leads)
