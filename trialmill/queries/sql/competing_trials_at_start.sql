-- uses: condition_mentions
WITH timed AS (SELECT * FROM condition_mentions WHERE duration_months IS NOT NULL)
SELECT t.nct_id, t.condition_name, t.terminated_flag, count(*) - 1 AS n_competitors,
    count(*) FILTER (o.phase_clean = t.phase_clean) - 1 AS n_same_phase
FROM timed t JOIN timed o ON o.condition_name = t.condition_name
    AND t.start_date_parsed BETWEEN o.start_date_parsed AND o.completion_date_parsed
GROUP BY 1, 2, 3
