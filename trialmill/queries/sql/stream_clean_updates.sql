-- uses: clean_versions
SELECT update_id, changed_at,
    nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    terminated_flag, phase_clean, start_date_parsed, completion_date_parsed,
    duration_months, why_stopped, enrollment_count, lead_sponsor, lead_sponsor_class
FROM clean_versions
WHERE is_trial AND update_id IS NOT NULL
