-- uses: clean_versions
WITH moments AS (
    SELECT DISTINCT date_trunc('month', pulled_at)::DATE AS batch_month, is_after
    FROM study_updates, unnest([0, 1]) AS sides (is_after)
),
standing AS (
    SELECT * FROM moments
    JOIN clean_versions ON coalesce(pulled_at < batch_month + to_months(is_after), true)
    QUALIFY is_trial
        AND version_no = max(version_no) OVER (PARTITION BY batch_month, is_after, nct_id)
)
SELECT batch_month, therapeutic_area_search_term, phase_clean,
    sum(is_after)::BIGINT AS total_trials,
    sum(is_after * terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // nullif(2 * total_trials, 0) / 10
        AS termination_rate_pct,
    sum(2 * is_after - 1)::BIGINT AS trials_change,
    sum((2 * is_after - 1) * terminated_flag)::BIGINT AS terminated_change
FROM standing
GROUP BY 1, 2, 3
