SELECT contact_key, count(*) AS leads,
       count(*) FILTER (WHERE disposition = 'duplicate') AS duplicates,
       min(first_contact_at) AS first_contact,
       max(first_contact_at) AS last_contact,
       count(DISTINCT source_label) AS sources
FROM ($clean_leads)
WHERE contact_key IS NOT NULL
GROUP BY contact_key
HAVING count(*) >= 2
