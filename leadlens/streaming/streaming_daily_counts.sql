SELECT day, source_label AS source, count(*) AS leads, count(*) FILTER (WHERE was_handed_off) AS handed_off
FROM ($clean_leads)
WHERE day IS NOT NULL
GROUP BY day, source_label
