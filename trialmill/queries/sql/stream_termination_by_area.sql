-- uses: upsert_trials
SELECT therapeutic_area_search_term,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct
FROM upsert_trials
GROUP BY 1
