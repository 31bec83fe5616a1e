-- uses: clean_trials
SELECT therapeutic_area_search_term, phase_clean, count(*) AS n_trials,
    sum(terminated_flag)::BIGINT AS terminated_trials,
    count(duration_months) AS n_with_duration, count(enrollment_count) AS n_with_enrollment,
    min(nct_id) AS min_nct_id, max(nct_id) AS max_nct_id, min(start_date_parsed) AS first_start,
    sum(coalesce(length(brief_title), 0) + coalesce(length(why_stopped), 0))::BIGINT AS text_chars
FROM clean_trials
GROUP BY ALL
