-- uses: raw_rows=snapshot flagged_rows
SELECT nct_id, issue, raw_value, NOT non_interventional_dropped AS row_kept
FROM flagged_rows f
JOIN trials_raw r USING (nct_id),
LATERAL (VALUES
    ('phase_unmapped', f.phase_unmapped, r.phase),
    ('start_dates_unparseable', f.start_dates_unparseable, r.start_date),
    ('completion_dates_unparseable', f.completion_dates_unparseable, r.completion_date),
    ('duration_negative_nulled', f.duration_negative_nulled, r.completion_date),
    ('duration_extreme_nulled', f.duration_extreme_nulled, r.completion_date),
    ('enrollment_invalid_nulled', f.enrollment_invalid_nulled, r.enrollment_count),
    ('sponsor_class_filled_unknown', f.sponsor_class_filled_unknown, r.lead_sponsor_class),
    ('non_interventional_dropped', f.non_interventional_dropped, r.study_type)
) AS issues (issue, applies, raw_value)
WHERE applies
