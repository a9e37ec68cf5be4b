-- Every stored payload with its first matching problem and, when 'ok', its spend.
WITH v AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM spend_payloads
),
j AS (
    SELECT *, doc IS NOT NULL AS valid, json_type(doc) AS top_type FROM v
),
k AS (
    SELECT *,
           CASE WHEN top_type = 'OBJECT' THEN list_contains(json_keys(doc), 'error') ELSE false END AS has_error,
           CASE WHEN top_type = 'OBJECT' THEN json_type(doc, '$$.data') END AS data_type,
           CASE WHEN top_type = 'OBJECT' AND json_type(doc, '$$.data') = 'ARRAY'
                THEN json_array_length(doc, '$$.data') END AS data_len,
           CASE WHEN top_type = 'OBJECT' AND json_type(doc, '$$.data') = 'ARRAY'
                THEN json_type(doc, '$$.data[0].spend') END AS spend_type,
           CASE WHEN top_type = 'OBJECT' AND json_type(doc, '$$.data') = 'ARRAY'
                THEN json_extract_string(doc, '$$.data[0].spend') END AS spend_text
    FROM j
),
p AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN NOT valid THEN 'not_json'
                WHEN has_error THEN 'error_object'
                WHEN top_type <> 'OBJECT' OR data_type IS NULL OR data_type <> 'ARRAY' OR data_len = 0 THEN 'empty_data'
                WHEN spend_type IS NULL OR spend_type = 'NULL' THEN 'missing_spend'
                WHEN spend_type NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
                     OR NOT regexp_matches(spend_text, '^[+-]?[0-9]+(\.[0-9]+)?$$') THEN 'bad_spend'
                ELSE 'ok' END AS problem
    FROM k
)
SELECT fetch_id, source, campaign_id, fetched_at, http_status, body, problem,
       CASE WHEN problem = 'ok' THEN CAST(round(CAST(spend_text AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END AS spend
FROM p
