-- uses: group_rates
SELECT label AS enrollment_bucket, total_trials, termination_rate_pct,
    row_number() OVER (ORDER BY smallest)::INT AS row_no
FROM group_rates
WHERE factor = 'size' AND label IS NOT NULL
