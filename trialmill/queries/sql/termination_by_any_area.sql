-- uses: kept_page_studies
WITH found AS (
    SELECT DISTINCT hit.area, nct_id, kept.area = hit.area AS is_first, terminated_flag
    FROM kept_page_studies kept JOIN page_studies hit USING (nct_id)
    WHERE kept.study_type = 'INTERVENTIONAL'
)
SELECT area, count(*) FILTER (is_first) AS first_trials,
    (2000 * sum(terminated_flag) FILTER (is_first) + first_trials) // (2 * first_trials) / 10
        AS first_rate_pct,
    count(nct_id) AS any_trials,
    (2000 * sum(terminated_flag) + any_trials) // (2 * any_trials) / 10 AS any_rate_pct
FROM unnest(['oncology', 'cardiology', 'neurology', 'immunology']) AS terms (area)
LEFT JOIN found USING (area)
GROUP BY area
