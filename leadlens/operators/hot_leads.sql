SELECT count(*) FILTER (WHERE odoo_probability >= 50) AS hot_50,
       count(*) FILTER (WHERE odoo_probability >= 70) AS hot_70
FROM ($clean_leads)
