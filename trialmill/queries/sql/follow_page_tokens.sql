-- uses: checked_responses
WITH RECURSIVE good AS (
    SELECT response_id, pull_id, area, page_no, page_token, next_page_token,
        count(*) OVER (PARTITION BY pull_id, area) AS longest
    FROM checked_responses WHERE verdict = 'good'
),
walk AS (
    SELECT response_id, pull_id, area, next_page_token, 1 AS steps
    FROM good WHERE coalesce(page_token, '') = ''
    UNION
    SELECT g.response_id, g.pull_id, g.area, g.next_page_token, steps + 1
    FROM walk w JOIN good g
        ON g.pull_id = w.pull_id AND g.area = w.area AND g.page_token = w.next_page_token
    WHERE steps < longest
)
SELECT response_id, g.pull_id, g.area, page_no, min(steps)::INT AS chain_position,
    coalesce(min(steps) = page_no, false) AS in_place
FROM good g LEFT JOIN walk USING (response_id)
GROUP BY response_id, g.pull_id, g.area, page_no
