-- uses: described_trials
SELECT therapeutic_area_search_term, count(*) AS total_trials,
    sum(terminated_flag)::BIGINT AS observed_stops, sum(risk) AS expected_stops,
    observed_stops / nullif(expected_stops, 0) AS observed_to_expected,
    observed_to_expected * 100 * max(overall) AS standardized_rate_pct
FROM (
    SELECT *, avg(terminated_flag) OVER (PARTITION BY phase_clean, enrollment_bucket) AS risk,
        avg(terminated_flag) OVER () AS overall
    FROM described_trials
)
GROUP BY 1
