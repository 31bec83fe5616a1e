-- The standard analyses in Spark SQL, as a starting point for a script of your own:
--     python -m trialmill sql-file --input standard_analyses.sql --table trials/ --output results/

-- Termination rate by therapeutic area, riskiest first.
SELECT therapeutic_area_search_term, count(*) AS total_trials,
    sum(terminated_flag) AS terminated_trials,
    round(100D * sum(terminated_flag) / count(*), 1) AS termination_rate_pct
FROM trials
GROUP BY ALL
ORDER BY termination_rate_pct DESC, therapeutic_area_search_term;

-- By phase. The labels of phased trials sort in the order of development.
SELECT phase_clean, count(*) AS total_trials,
    round(100D * sum(terminated_flag) / count(*), 1) AS termination_rate_pct
FROM trials
WHERE phase_clean <> 'Not Applicable'
GROUP BY ALL
ORDER BY phase_clean;

-- Every standard report is also a view on trials; its row_no gives its order.
SELECT * EXCEPT (row_no) FROM termination_by_area_phase ORDER BY row_no;
SELECT * EXCEPT (row_no) FROM duration_by_area_phase ORDER BY row_no;
SELECT * EXCEPT (row_no) FROM stop_reasons ORDER BY row_no;
SELECT * EXCEPT (row_no) FROM termination_by_sponsor_class ORDER BY row_no;
SELECT * EXCEPT (row_no) FROM termination_by_enrollment ORDER BY row_no;
SELECT * EXCEPT (row_no) FROM starts_by_year ORDER BY row_no;

-- The trials of more than one condition.
SELECT nct_id, brief_title
FROM trials
WHERE contains(conditions, '; ')
ORDER BY nct_id, brief_title;
