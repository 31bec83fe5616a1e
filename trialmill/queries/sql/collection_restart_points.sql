-- uses: landed_pages
WITH reached AS (
    SELECT pull_id, area, count(*) AS n, sum(n_studies) AS studies,
        last(next_page_token ORDER BY page_no) AS token
    FROM landed_pages WHERE accepted GROUP BY ALL
)
SELECT pull_id, area,
    CASE WHEN n > 0 AND token IS NULL THEN 'complete'
        WHEN list_contains(asked, coalesce(n, 0) + 1) THEN 'failed'
        ELSE 'interrupted'
    END AS state,
    coalesce(n, 0)::INT AS pages_accepted, coalesce(studies, 0)::BIGINT AS studies_kept,
    CASE WHEN state <> 'complete' THEN pages_accepted + 1 END AS resume_page_no,
    token AS resume_token
FROM (SELECT pull_id, area, list(page_no) AS asked FROM api_responses GROUP BY ALL)
LEFT JOIN reached USING (pull_id, area)
