-- uses: clean_versions
WITH standing AS (
    SELECT * FROM (SELECT make_date(2026, unnest(range(1, 8)), 1) AS as_of_date)
    JOIN clean_versions ON coalesce(changed_at < as_of_date, true)
    QUALIFY is_trial AND version_no = max(version_no) OVER (PARTITION BY as_of_date, nct_id)
)
SELECT as_of_date, therapeutic_area_search_term,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct
FROM standing
GROUP BY 1, 2
