-- uses: clean_trials watched_ids
SELECT watchlist_id, w.nct_id, t.nct_id IS NOT NULL AS found, brief_title,
    therapeutic_area_search_term, phase_clean, overall_status, terminated_flag
FROM watched_ids w LEFT JOIN clean_trials t ON t.nct_id = w.nct_id
