-- The distinct responses with their verdict, and the parsed body of the good ones.
SELECT *,
    CASE WHEN http_status IS NULL THEN 'network_error'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'good'
        ELSE 'corrupt_body'
    END AS verdict,
    (CASE WHEN verdict = 'good' THEN body END)::JSON AS page,
    CASE WHEN verdict = 'good' THEN coalesce(json_array_length(page, '$.studies'), 0)::INT
    END AS n_studies,
    nullif(page ->> '$.nextPageToken', '') AS next_page_token
FROM (SELECT DISTINCT * FROM api_responses)
