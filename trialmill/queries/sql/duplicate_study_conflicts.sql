-- uses: page_studies
WITH cells AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY nct_id, column_name ORDER BY area_rank, pull_id, page_no, pos) AS kept_value
    FROM page_studies UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        brief_title, conditions, overall_status, phase, start_date, completion_date, why_stopped,
        enrollment_count, study_type, lead_sponsor, lead_sponsor_class))
    WHERE area_rank > 0 AND nct_id IS NOT NULL
)
SELECT nct_id, column_name, count(DISTINCT [value]) AS n_values, kept_value,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS n_overruled
FROM cells
GROUP BY nct_id, column_name, kept_value
HAVING n_values > 1
