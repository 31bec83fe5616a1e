-- uses: condition_mentions
SELECT condition_name,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct,
    count(DISTINCT [area])::INT AS n_areas
FROM condition_mentions
GROUP BY 1
