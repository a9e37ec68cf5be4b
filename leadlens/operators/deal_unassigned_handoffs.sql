WITH h AS (
    SELECT lead_id, odoo_probability, last_activity_at, nullif(odoo_salesperson, '') AS closer
    FROM ($clean_leads) WHERE disposition IS NULL AND was_handed_off
),
u AS (
    SELECT lead_id, row_number() OVER (ORDER BY odoo_probability DESC NULLS LAST, last_activity_at DESC NULLS LAST, lead_id) AS position
    FROM h WHERE closer IS NULL
),
l AS (SELECT closer, count(*) AS own FROM h WHERE closer IS NOT NULL GROUP BY closer),
-- Every closer could get every lead: the places are taken by load, then by name.
p AS (
    SELECT closer, own + i AS load, row_number() OVER (ORDER BY own + i, closer) AS position
    FROM l, range(1, 1 + (SELECT count(*) FROM u)) r(i)
)
SELECT u.position, u.lead_id, p.closer, p.load FROM u LEFT JOIN p USING (position)
