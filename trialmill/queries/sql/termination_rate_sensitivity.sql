-- uses: clean_trials
WITH marked AS (
    SELECT *, terminated_flag = 1 AS stopped, stopped OR overall_status = 'COMPLETED' AS closed,
        overall_status = 'UNKNOWN' AS silent
    FROM clean_trials
)
SELECT definition, therapeutic_area_search_term,
    count(*) AS total_trials, count(*) FILTER (is_stop) AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct,
    rank() OVER (PARTITION BY definition ORDER BY termination_rate_pct DESC)::INT AS risk_rank
FROM marked,
LATERAL (VALUES
    ('headline', true, stopped),
    ('suspensions are not stops', true, overall_status IN ('TERMINATED', 'WITHDRAWN')),
    ('withdrawn trials left out', overall_status IS DISTINCT FROM 'WITHDRAWN', stopped),
    ('closed trials only', closed, stopped),
    ('closed trials, silent ones as stops', closed OR silent, stopped OR silent)
) AS definitions (definition, counts, is_stop)
WHERE counts
GROUP BY 1, 2
