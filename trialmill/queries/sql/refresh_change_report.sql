-- uses: upsert_trials
SELECT coalesce(a.nct_id, b.nct_id) AS nct_id,
    CASE WHEN b.nct_id IS NULL THEN 'added' WHEN a.nct_id IS NULL THEN 'dropped' ELSE 'modified'
    END AS change_type,
    CASE WHEN change_type = 'modified' THEN concat_ws(',',
        if(a.brief_title IS DISTINCT FROM b.brief_title, 'brief_title', NULL),
        if(a.therapeutic_area_search_term IS DISTINCT FROM b.therapeutic_area_search_term,
            'therapeutic_area_search_term', NULL),
        if(a.conditions IS DISTINCT FROM b.conditions, 'conditions', NULL),
        if(a.overall_status IS DISTINCT FROM b.overall_status, 'overall_status', NULL),
        if(a.terminated_flag IS DISTINCT FROM b.terminated_flag, 'terminated_flag', NULL),
        if(a.phase_clean IS DISTINCT FROM b.phase_clean, 'phase_clean', NULL),
        if(a.start_date_parsed IS DISTINCT FROM b.start_date_parsed, 'start_date_parsed', NULL),
        if(a.completion_date_parsed IS DISTINCT FROM b.completion_date_parsed,
            'completion_date_parsed', NULL),
        if(a.duration_months IS DISTINCT FROM b.duration_months, 'duration_months', NULL),
        if(a.why_stopped IS DISTINCT FROM b.why_stopped, 'why_stopped', NULL),
        if(a.enrollment_count IS DISTINCT FROM b.enrollment_count, 'enrollment_count', NULL),
        if(a.lead_sponsor IS DISTINCT FROM b.lead_sponsor, 'lead_sponsor', NULL),
        if(a.lead_sponsor_class IS DISTINCT FROM b.lead_sponsor_class, 'lead_sponsor_class', NULL)
    ) END AS changed_columns,
    b.overall_status AS status_before, a.overall_status AS status_after,
    coalesce(a.terminated_flag, 0) - coalesce(b.terminated_flag, 0) AS flag_change
FROM (SELECT * FROM clean_versions WHERE is_trial AND update_id IS NULL) b
FULL JOIN upsert_trials a ON a.nct_id = b.nct_id
WHERE changed_columns IS DISTINCT FROM ''
