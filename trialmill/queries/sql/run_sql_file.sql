-- uses: export_analysis_results trials=clean_trials
SELECT list_position([
        'termination_by_area', 'termination_by_phase', 'termination_by_area_phase',
        'duration_by_area_phase', 'stop_reasons', 'termination_by_sponsor_class',
        'termination_by_enrollment', 'starts_by_year'], result_name)::INT AS statement_no,
    row_no::BIGINT AS row_no, label_1, label_2, n_trials, measure
FROM export_analysis_results
UNION ALL
SELECT 9, row_number() OVER (ORDER BY nct_id NULLS FIRST, brief_title NULLS FIRST),
    nct_id, brief_title, NULL, NULL
FROM trials
WHERE contains(conditions, '; ')
