-- uses: upsert_trials
WITH plans AS (
    SELECT nct_id,
        arg_max(completion_date_parsed, version_no) - arg_min(completion_date_parsed, version_no)
            AS days
    FROM clean_versions
    WHERE is_trial AND completion_date_parsed IS NOT NULL AND overall_status IN (
        'NOT_YET_RECRUITING', 'RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING')
    GROUP BY nct_id
    HAVING bool_or(update_id IS NULL) AND count(update_id) > 0
)
SELECT CASE WHEN days < 0 THEN 'brought forward' WHEN days = 0 THEN 'unchanged'
        WHEN days <= 183 THEN 'up to 6 months late' WHEN days <= 365 THEN 'up to a year late'
        ELSE 'later'
    END AS slippage,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct
FROM upsert_trials JOIN plans USING (nct_id)
GROUP BY 1
