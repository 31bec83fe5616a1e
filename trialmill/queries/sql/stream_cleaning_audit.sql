-- uses: raw_rows=study_versions flagged_rows
SELECT pull_date, n_delivered, n_delivered - count(*) AS n_repeats,
    count(*) FILTER (pulled_at > changed_at + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (kept) AS raw_row_count,
    count(*) FILTER (kept AND phase_unmapped) AS phase_unmapped,
    count(*) FILTER (kept AND start_dates_unparseable) AS start_dates_unparseable,
    count(*) FILTER (kept AND completion_dates_unparseable) AS completion_dates_unparseable,
    count(*) FILTER (kept AND duration_negative_nulled) AS duration_negative_nulled,
    count(*) FILTER (kept AND duration_extreme_nulled) AS duration_extreme_nulled,
    count(*) FILTER (kept AND enrollment_invalid_nulled) AS enrollment_invalid_nulled,
    count(*) FILTER (kept AND sponsor_class_filled_unknown) AS sponsor_class_filled_unknown,
    count(*) FILTER (kept AND non_interventional_dropped) AS non_interventional_dropped,
    count(*) FILTER (kept AND NOT non_interventional_dropped) AS clean_row_count
FROM (SELECT *, NOT is_removed AS kept FROM flagged_rows)
JOIN (SELECT pulled_at::DATE AS pull_date, count(*) AS n_delivered FROM study_updates GROUP BY 1)
    ON pull_date = pulled_at::DATE
GROUP BY pull_date, n_delivered
