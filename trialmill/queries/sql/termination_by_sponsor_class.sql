-- uses: group_rates
SELECT label AS lead_sponsor_class, total_trials, termination_rate_pct,
    row_number() OVER (ORDER BY termination_rate_pct DESC, label)::INT AS row_no
FROM group_rates
WHERE factor = 'class'
