-- uses: kept_page_studies
SELECT coalesce(nullif(concat_ws('/',
        CASE WHEN list_contains(phases, 'EARLY_PHASE1') THEN 'Early Phase 1' END,
        CASE WHEN list_contains(phases, 'PHASE1') THEN 'Phase 1' END,
        CASE WHEN list_contains(phases, 'PHASE2') THEN 'Phase 2' END,
        CASE WHEN list_contains(phases, 'PHASE3') THEN 'Phase 3' END,
        CASE WHEN list_contains(phases, 'PHASE4') THEN 'Phase 4' END
    ), ''), 'Not Applicable') AS phase_combination,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct
FROM kept_page_studies
WHERE study_type = 'INTERVENTIONAL'
GROUP BY 1
