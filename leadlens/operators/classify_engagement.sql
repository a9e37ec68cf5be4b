SELECT lead_id,
       coalesce(ai_handled, false) AS ai,
       CASE WHEN disposition IS NULL THEN
            CASE WHEN coalesce(outbound_call_count, 0) > 0 THEN 'call' ELSE 'chat' END END AS channel,
       CASE WHEN disposition IS NULL THEN was_handed_off END AS assigned
FROM ($clean_leads)
