-- uses: group_rates
SELECT label AS therapeutic_area_search_term, sublabel AS phase_clean,
    total_trials, termination_rate_pct,
    row_number() OVER (ORDER BY label NULLS FIRST, sublabel)::INT AS row_no
FROM group_rates
WHERE factor = 'area and phase' AND sublabel IS NOT NULL
