-- uses: clean_versions
SELECT nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    terminated_flag, phase_clean, start_date_parsed, completion_date_parsed,
    duration_months, why_stopped, enrollment_count, lead_sponsor, lead_sponsor_class,
    update_id AS last_update_id
FROM clean_versions
QUALIFY version_no = max(version_no) OVER (PARTITION BY nct_id) AND is_trial
