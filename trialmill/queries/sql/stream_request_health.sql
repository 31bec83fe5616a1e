-- uses: checked_responses
SELECT time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(back) AS window_start, area,
    count(*) AS n_responses,
    count(*) FILTER (verdict = 'network_error') AS n_network_errors,
    count(*) FILTER (verdict = 'http_error') AS n_http_errors,
    count(*) FILTER (verdict = 'corrupt_body') AS n_corrupt,
    coalesce(sum(n_studies), 0)::BIGINT AS n_studies
FROM checked_responses, unnest([0, 6, 12, 18]) AS shifts (back)
GROUP BY 1, 2
