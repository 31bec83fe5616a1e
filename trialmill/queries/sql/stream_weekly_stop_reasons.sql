-- uses: clean_versions reason_categories
SELECT date_trunc('week', changed_at)::DATE AS week_start, therapeutic_area_search_term,
    stop_reason_category, count(*) AS n_reports, count(DISTINCT nct_id) AS n_trials
FROM clean_versions JOIN reason_categories USING (why_stopped)
WHERE is_trial AND terminated_flag = 1 AND update_id IS NOT NULL
GROUP BY 1, 2, 3
