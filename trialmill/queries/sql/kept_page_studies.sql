-- Each study's first hit on the decoded pages of the four areas.
-- uses: page_studies
SELECT *, count(*) OVER (PARTITION BY nct_id) AS n_hits,
    coalesce(overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED'), false)::INT
        AS terminated_flag
FROM page_studies
WHERE area_rank > 0
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY area_rank, pull_id, page_no, pos) = 1
