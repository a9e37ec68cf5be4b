WITH f AS (
    SELECT source_label AS source,
           count(*) FILTER (WHERE true) AS total,
           count(*) FILTER (WHERE ai) AS ai,
           count(*) FILTER (WHERE NOT ai) AS no_ai,
           count(*) FILTER (WHERE ai AND bucket = 'active') AS ai_active,
           count(*) FILTER (WHERE ai AND bucket = 'abandoned') AS ai_abandoned,
           count(*) FILTER (WHERE ai AND bucket = 'duplicate') AS ai_duplicate,
           count(*) FILTER (WHERE NOT ai AND bucket = 'active') AS no_ai_active,
           count(*) FILTER (WHERE NOT ai AND bucket = 'abandoned') AS no_ai_abandoned,
           count(*) FILTER (WHERE NOT ai AND bucket = 'duplicate') AS no_ai_duplicate,
           count(*) FILTER (WHERE active AND calls > 0) AS call,
           count(*) FILTER (WHERE active AND calls = 0) AS chat,
           count(*) FILTER (WHERE active AND calls > 0 AND was_handed_off = true) AS call_assigned,
           count(*) FILTER (WHERE active AND calls > 0 AND was_handed_off = false) AS call_unassigned,
           count(*) FILTER (WHERE active AND calls = 0 AND was_handed_off = true) AS chat_assigned,
           count(*) FILTER (WHERE active AND calls = 0 AND was_handed_off = false) AS chat_unassigned
    FROM (SELECT *, coalesce(ai_handled, false) AS ai,
               CASE WHEN disposition IS NULL THEN 'active' WHEN disposition = 'duplicate' THEN 'duplicate' ELSE 'abandoned' END AS bucket,
               disposition IS NULL AS active, coalesce(outbound_call_count, 0) AS calls
        FROM ($clean_leads)) x
    WHERE day >= DATE '$as_of' - 6
    GROUP BY source_label
),
n AS (
    SELECT source, 0 AS o, 'source' AS node, total AS leads FROM f
    UNION ALL SELECT source, 1, 'ai', ai FROM f
    UNION ALL SELECT source, 2, 'no_ai', no_ai FROM f
    UNION ALL SELECT source, 3, 'active', ai_active + no_ai_active FROM f
    UNION ALL SELECT source, 4, 'abandoned', ai_abandoned + no_ai_abandoned FROM f
    UNION ALL SELECT source, 5, 'duplicate', ai_duplicate + no_ai_duplicate FROM f
    UNION ALL SELECT source, 6, 'call', call FROM f
    UNION ALL SELECT source, 7, 'chat', chat FROM f
    UNION ALL SELECT source, 8, 'assigned', call_assigned + chat_assigned FROM f
    UNION ALL SELECT source, 9, 'unassigned', call_unassigned + chat_unassigned FROM f
),
kept AS (
    SELECT source, node, leads, CAST(row_number() OVER (PARTITION BY source ORDER BY o) - 1 AS INTEGER) AS node_index
    FROM n WHERE leads > 0
),
e AS (
    SELECT source, 'source' AS a, 'ai' AS b, ai AS w FROM f
    UNION ALL SELECT source, 'source', 'no_ai', no_ai FROM f
    UNION ALL SELECT source, 'ai', 'active', ai_active FROM f
    UNION ALL SELECT source, 'ai', 'abandoned', ai_abandoned FROM f
    UNION ALL SELECT source, 'ai', 'duplicate', ai_duplicate FROM f
    UNION ALL SELECT source, 'no_ai', 'active', no_ai_active FROM f
    UNION ALL SELECT source, 'no_ai', 'abandoned', no_ai_abandoned FROM f
    UNION ALL SELECT source, 'no_ai', 'duplicate', no_ai_duplicate FROM f
    UNION ALL SELECT source, 'active', 'call', call FROM f
    UNION ALL SELECT source, 'active', 'chat', chat FROM f
    UNION ALL SELECT source, 'call', 'assigned', call_assigned FROM f
    UNION ALL SELECT source, 'call', 'unassigned', call_unassigned FROM f
    UNION ALL SELECT source, 'chat', 'assigned', chat_assigned FROM f
    UNION ALL SELECT source, 'chat', 'unassigned', chat_unassigned FROM f
)
SELECT e.source, e.a AS from_node, e.b AS to_node, x.node_index AS from_index, y.node_index AS to_index,
       CAST(e.w AS BIGINT) AS leads
FROM e
JOIN kept x ON x.source = e.source AND x.node = e.a
JOIN kept y ON y.source = e.source AND y.node = e.b
WHERE e.w > 0
