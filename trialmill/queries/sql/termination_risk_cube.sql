-- uses: described_trials
SELECT grouping(area, stage, class, size)::INT AS rolled_up,
    if(grouping(area) = 1, '(all)', area) AS therapeutic_area_search_term,
    coalesce(stage, '(all)') AS phase_clean,
    coalesce(class, '(all)') AS lead_sponsor_class,
    coalesce(size, '(all)') AS enrollment_bucket,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct,
    avg(duration_months) AS avg_duration_months
FROM (
    SELECT area, phase_clean AS stage, lead_sponsor_class AS class,
        coalesce(enrollment_bucket, 'Unknown') AS size, terminated_flag, duration_months
    FROM described_trials
)
GROUP BY CUBE (area, stage, class, size)
HAVING count(*) > 0
