-- uses: clean_trials
SELECT t.nct_id, t.lead_sponsor, t.start_date_parsed, t.terminated_flag,
    count(p.nct_id) AS prior_closed, coalesce(sum(p.terminated_flag), 0)::BIGINT AS prior_stopped,
    avg(p.terminated_flag) AS prior_stop_rate
FROM clean_trials t
LEFT JOIN (
    SELECT * FROM clean_trials
    WHERE duration_months IS NOT NULL AND (terminated_flag = 1 OR overall_status = 'COMPLETED')
) p ON p.lead_sponsor = t.lead_sponsor AND p.completion_date_parsed < t.start_date_parsed
WHERE t.lead_sponsor IS NOT NULL AND t.start_date_parsed IS NOT NULL
GROUP BY 1, 2, 3, 4
