-- uses: described_trials
SELECT therapeutic_area_search_term, phase_clean, terminated_flag, count(*) AS n_trials,
    min(duration_months) AS min_months,
    quantile_cont(duration_months, 0.25) AS p25_months,
    quantile_cont(duration_months, 0.5) AS median_months,
    quantile_cont(duration_months, 0.75) AS p75_months,
    quantile_cont(duration_months, 0.9) AS p90_months,
    max(duration_months) AS max_months
FROM described_trials
WHERE duration_months IS NOT NULL AND phase IS NOT NULL
GROUP BY ALL
