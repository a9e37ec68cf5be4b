SELECT count(*) FILTER (WHERE day = DATE '$as_of') AS new_shown,
       least(count(*) FILTER (WHERE was_handed_off), 80) AS handoffs_shown,
       count(*) FILTER (WHERE was_handed_off) AS handoffs_total
FROM ($clean_leads)
