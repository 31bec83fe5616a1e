-- uses: group_rates
SELECT label AS therapeutic_area_search_term, total_trials, terminated_trials, termination_rate_pct,
    row_number() OVER (ORDER BY termination_rate_pct DESC, label NULLS FIRST)::INT AS row_no
FROM group_rates
WHERE factor = 'area'
