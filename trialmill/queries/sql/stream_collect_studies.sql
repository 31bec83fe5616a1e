-- uses: landed_studies
SELECT nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    phase, start_date, completion_date, why_stopped, enrollment_count, study_type,
    lead_sponsor, lead_sponsor_class, response_id
FROM landed_studies
WHERE accepted AND area_rank > 0
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY area_rank, pull_id, page_no, pos) = 1
