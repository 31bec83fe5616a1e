-- uses: upsert_trials
WITH followed AS (
    SELECT now.terminated_flag, before.enrollment_count AS planned, now.enrollment_count AS final
    FROM upsert_trials now JOIN clean_versions before USING (nct_id)
    WHERE before.update_id IS NULL AND before.is_trial AND before.overall_status IN (
            'NOT_YET_RECRUITING', 'RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING')
        AND (now.terminated_flag = 1 OR now.overall_status = 'COMPLETED')
        AND planned IS NOT NULL AND final IS NOT NULL
),
placed AS (
    SELECT enrollment_bucket,
        CASE WHEN planned >= low AND planned < high THEN terminated_flag END AS by_plan,
        CASE WHEN final >= low AND final < high THEN terminated_flag END AS by_final
    FROM followed, (VALUES
        ('<50', 0, 50), ('50-199', 50, 200), ('200-499', 200, 500), ('500+', 500, 'inf'::DOUBLE)
    ) AS buckets (enrollment_bucket, low, high)
)
SELECT enrollment_bucket, count(by_plan) AS planned_trials,
    (2000 * sum(by_plan) + planned_trials) // (2 * planned_trials) / 10 AS planned_rate_pct,
    count(by_final) AS final_trials,
    (2000 * sum(by_final) + final_trials) // (2 * final_trials) / 10 AS final_rate_pct
FROM placed
GROUP BY 1
HAVING planned_trials + final_trials > 0
