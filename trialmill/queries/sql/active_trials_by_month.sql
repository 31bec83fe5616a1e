-- uses: clean_trials
SELECT therapeutic_area_search_term, m::DATE AS month_start, count(*) AS n_active,
    count(*) FILTER (m = date_trunc('month', start_date_parsed)) AS n_started,
    count(*) FILTER (m = date_trunc('month', completion_date_parsed)) AS n_ended,
    count(*) FILTER (m = date_trunc('month', completion_date_parsed) AND terminated_flag = 1)
        AS n_stopped,
    sum(coalesce(enrollment_count, 0)) AS active_enrollment
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('month', start_date_parsed), completion_date_parsed, INTERVAL 1 MONTH)) AS m
    FROM clean_trials WHERE duration_months IS NOT NULL
)
GROUP BY 1, 2
