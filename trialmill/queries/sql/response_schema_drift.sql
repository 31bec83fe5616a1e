-- uses: checked_responses
WITH RECURSIVE walk AS (
    SELECT response_id, requested_at, generate_subscripts(page -> '$.studies[*]', 1) AS pos,
        NULL::VARCHAR AS path, unnest(page -> '$.studies[*]') AS value
    FROM checked_responses
    UNION ALL
    SELECT response_id, requested_at, pos,
        CASE WHEN key IS NULL THEN concat(path, '[]') ELSE concat(path || '.', key) END, child
    FROM (
        SELECT *, unnest(json_keys(value)) AS key,
            unnest(list_concat(value -> '$.*', value -> '$[*]')) AS child
        FROM walk
    )
)
SELECT path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT (response_id, pos)) AS n_studies,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM walk
WHERE path IS NOT NULL
GROUP BY 1, 2
