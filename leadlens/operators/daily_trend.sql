SELECT day, strftime(day, '%d/%m') AS label, count(*) AS leads,
       count(*) FILTER (WHERE was_handed_off) AS handed_off
FROM ($clean_leads)
WHERE day >= DATE '$as_of' - 20
GROUP BY day
