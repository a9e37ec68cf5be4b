SELECT count(*) AS leads
FROM ($clean_leads)
WHERE day BETWEEN CAST(date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH AS DATE)
              AND CAST(DATE '$as_of' - INTERVAL 1 MONTH AS DATE)
