-- uses: raw_rows=snapshot flagged_rows
SELECT count(*) AS raw_row_count,
    count(*) FILTER (phase_unmapped) AS phase_unmapped,
    count(*) FILTER (start_dates_unparseable) AS start_dates_unparseable,
    count(*) FILTER (completion_dates_unparseable) AS completion_dates_unparseable,
    count(*) FILTER (duration_negative_nulled) AS duration_negative_nulled,
    count(*) FILTER (duration_extreme_nulled) AS duration_extreme_nulled,
    count(*) FILTER (enrollment_invalid_nulled) AS enrollment_invalid_nulled,
    count(*) FILTER (sponsor_class_filled_unknown) AS sponsor_class_filled_unknown,
    count(*) FILTER (non_interventional_dropped) AS non_interventional_dropped,
    count(*) FILTER (NOT non_interventional_dropped) AS clean_row_count,
    round_even(1000 * clean_row_count / nullif(raw_row_count, 0), 0) / 10 AS pct_rows_retained
FROM flagged_rows
