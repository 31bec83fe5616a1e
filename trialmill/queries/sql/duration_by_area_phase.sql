-- uses: described_trials
SELECT area AS therapeutic_area_search_term, phase AS phase_clean,
    round(sum(duration_months) / count(duration_months), 1) AS avg_duration_months,
    count(duration_months) AS n_trials,
    row_number() OVER (ORDER BY area NULLS FIRST, phase)::INT AS row_no
FROM described_trials
GROUP BY area, phase
HAVING phase IS NOT NULL AND n_trials > 0
