-- Each page's good response with the lowest id, and whether its search accepts it.
-- uses: checked_responses
WITH chosen AS (
    SELECT * FROM checked_responses WHERE verdict = 'good'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY pull_id, area, page_no)
)
SELECT *, page_no - 1 = (
    SELECT count(next_page_token) FROM chosen earlier
    WHERE earlier.pull_id = chosen.pull_id AND earlier.area = chosen.area
        AND earlier.page_no BETWEEN 1 AND chosen.page_no - 1
) AS accepted
FROM chosen
