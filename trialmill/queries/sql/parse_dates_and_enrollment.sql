-- uses: raw_rows=snapshot parsed_rows
SELECT nct_id, start_date_parsed, completion_date_parsed, duration_days, enrollment_number
FROM parsed_rows
