-- uses: raw_rows=sighted_versions parsed_rows
WITH compared AS (
    SELECT pull_id, pulled_at, sighted, row_number() OVER study AS version_no,
        (brief_title, conditions, overall_status, phase, start_date, completion_date, why_stopped,
            enrollment_number, study_type, lead_sponsor, lead_sponsor_class) AS content,
        lag(content) OVER study AS earlier
    FROM parsed_rows
    WHERE nct_id IS NOT NULL
    WINDOW study AS (PARTITION BY nct_id ORDER BY pulled_at NULLS FIRST, pull_id)
)
SELECT pull_id, pulled_at, CASE WHEN version_no = 1 THEN 'new' ELSE 'changed' END AS change_type,
    sighted.*
FROM compared
WHERE pull_id IS NOT NULL AND (version_no = 1 OR content IS DISTINCT FROM earlier)
