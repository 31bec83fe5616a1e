-- uses: kept_page_studies
SELECT nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    phase, start_date, completion_date, why_stopped, enrollment_count, study_type,
    lead_sponsor, lead_sponsor_class, pull_id, page_no, pos, n_hits
FROM kept_page_studies
