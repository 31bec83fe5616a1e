-- The raw snapshot, and the first hit of each study that only the further areas found.
-- uses: page_studies
SELECT *, false AS is_added FROM trials_raw
UNION ALL
SELECT nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    phase, start_date, completion_date, why_stopped, enrollment_count, study_type,
    lead_sponsor, lead_sponsor_class, true
FROM page_studies
WHERE area IN ('dermatology', 'endocrinology')
    AND nct_id IS NOT NULL AND nct_id NOT IN (SELECT nct_id FROM trials_raw)
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY area, pull_id, page_no, pos) = 1
