-- uses: group_rates
SELECT label AS phase_clean, total_trials, termination_rate_pct,
    row_number() OVER (ORDER BY label)::INT AS row_no
FROM group_rates
WHERE factor = 'phase' AND label IS NOT NULL
