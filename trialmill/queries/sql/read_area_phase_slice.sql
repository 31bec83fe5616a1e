-- uses: clean_trials
SELECT * FROM clean_trials
WHERE therapeutic_area_search_term = 'oncology' AND phase_clean = 'Phase 2'
