-- uses: described_trials
WITH sponsors AS (
    SELECT area, lead_sponsor,
        count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
        (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10
            AS termination_rate_pct,
        terminated_trials / sum(sum(terminated_flag)) OVER (PARTITION BY area)
            AS share_of_area_stops
    FROM described_trials GROUP BY 1, 2
)
SELECT area AS therapeutic_area_search_term,
    row_number() OVER (
        PARTITION BY area ORDER BY terminated_trials DESC, total_trials, lead_sponsor
    )::INT AS sponsor_rank,
    * EXCLUDE (area)
FROM sponsors
WHERE lead_sponsor IS NOT NULL AND terminated_trials > 0
QUALIFY sponsor_rank <= 10
