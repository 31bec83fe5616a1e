-- uses: resolve_sponsor_names
SELECT canonical_sponsor, n_spellings,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct
FROM clean_trials JOIN resolve_sponsor_names USING (lead_sponsor)
GROUP BY 1, 2
