-- uses: clean_trials
WITH cohorts AS (
    SELECT therapeutic_area_search_term, year(start_date_parsed)::INT AS start_year,
        count(*) FILTER (overall_status = 'COMPLETED') AS n_completed,
        count(*) FILTER (overall_status = 'TERMINATED') AS n_terminated,
        count(*) FILTER (overall_status = 'WITHDRAWN') AS n_withdrawn,
        count(*) FILTER (overall_status = 'SUSPENDED') AS n_suspended,
        count(*) - n_completed - sum(terminated_flag)::BIGINT AS n_other,
        nullif(count(*) - n_other, 0) AS n, sum(terminated_flag) / n AS p, 1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM clean_trials WHERE start_date_parsed IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (n, p, z, margin), p AS closed_stop_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS rate_low,
    (p + z * z / (2 * n) + margin) / (1 + z * z / n) AS rate_high
FROM cohorts
