WITH h AS (
    SELECT lead_id, valid_from, valid_to, coalesce(odoo_stage, '(sin etapa)') AS stage
    FROM ($lead_state_history) WHERE lead_id IN (SELECT lead_id FROM ($clean_leads))
),
b AS (
    SELECT *, CASE WHEN lag(stage) OVER w = stage AND lag(valid_to) OVER w = valid_from THEN 0 ELSE 1 END AS begins
    FROM h WINDOW w AS (PARTITION BY lead_id ORDER BY valid_from)
),
n AS (SELECT *, sum(begins) OVER (PARTITION BY lead_id ORDER BY valid_from) AS stay FROM b),
s AS (
    SELECT lead_id, stay, any_value(stage) AS from_stage, min(valid_from) AS begun,
           CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS ended
    FROM n GROUP BY lead_id, stay
),
m AS (
    SELECT s.*, t.from_stage AS to_stage
    FROM s LEFT JOIN s t ON t.lead_id = s.lead_id AND t.stay = s.stay + 1 AND t.begun = s.ended
)
SELECT from_stage, to_stage, count(*) AS stays, count(DISTINCT lead_id) AS leads, count(*) FILTER (WHERE ended IS NULL) AS still_there,
       CASE WHEN to_stage IS NOT NULL THEN median((epoch_us(ended) - epoch_us(begun)) / 3.6e9) END AS median_hours
FROM m GROUP BY from_stage, to_stage
