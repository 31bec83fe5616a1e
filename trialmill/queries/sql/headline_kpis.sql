-- uses: group_rates
WITH riskiest AS (
    SELECT * FROM group_rates WHERE factor = 'area' OR label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY factor ORDER BY termination_rate_pct DESC, label NULLS FIRST) = 1
)
SELECT coalesce(whole.total_trials, 0) AS total_trials,
    coalesce(whole.terminated_trials, 0) AS terminated_trials, whole.termination_rate_pct,
    p.label AS riskiest_phase, p.termination_rate_pct AS riskiest_phase_rate_pct,
    a.label AS riskiest_area, a.termination_rate_pct AS riskiest_area_rate_pct,
    s.termination_rate_pct AS small_trial_rate_pct, l.termination_rate_pct AS large_trial_rate_pct,
    (s.terminated_trials / s.total_trials) / nullif(l.terminated_trials / l.total_trials, 0)
        AS small_to_large_ratio
FROM (SELECT 1)
LEFT JOIN riskiest whole ON whole.factor = 'all'
LEFT JOIN riskiest p ON p.factor = 'phase'
LEFT JOIN riskiest a ON a.factor = 'area'
LEFT JOIN group_rates s ON s.factor = 'size' AND s.label = '<50'
LEFT JOIN group_rates l ON l.factor = 'size' AND l.label = '500+'
