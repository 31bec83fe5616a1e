-- Clean trials with the attributes that reports group by.
-- uses: clean_trials
SELECT *, therapeutic_area_search_term AS area,
    CASE WHEN enrollment_count >= 500 THEN '500+'
        WHEN enrollment_count >= 200 THEN '200-499'
        WHEN enrollment_count >= 50 THEN '50-199'
        WHEN enrollment_count > 0 THEN '<50'
    END AS enrollment_bucket,
    nullif(phase_clean, 'Not Applicable') AS phase
FROM clean_trials
