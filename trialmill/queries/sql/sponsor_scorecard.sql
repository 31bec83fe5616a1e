-- uses: explained_stops
WITH classes AS (
    SELECT DISTINCT ON (lead_sponsor) lead_sponsor, lead_sponsor_class AS usual_class
    FROM described_trials GROUP BY 1, 2 ORDER BY count(*) DESC, usual_class
),
reasons AS (
    SELECT DISTINCT ON (lead_sponsor) lead_sponsor, stop_reason_category AS top_stop_reason
    FROM explained_stops GROUP BY 1, 2 ORDER BY count(*) DESC, top_stop_reason
)
SELECT lead_sponsor, usual_class,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct,
    count(DISTINCT [area])::INT AS n_areas, median(duration_months) AS median_duration_months,
    top_stop_reason
FROM described_trials JOIN classes USING (lead_sponsor) LEFT JOIN reasons USING (lead_sponsor)
GROUP BY lead_sponsor, usual_class, top_stop_reason
