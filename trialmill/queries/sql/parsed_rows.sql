-- The rows of raw_rows without missing-value tokens, and with dates and enrollment as read.
WITH blanked AS (
    SELECT * EXCLUDE (
            nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
            phase, start_date, completion_date, why_stopped, enrollment_count, study_type,
            lead_sponsor, lead_sponsor_class),
        CASE WHEN COLUMNS([
            'nct_id', 'brief_title', 'therapeutic_area_search_term', 'conditions',
            'overall_status', 'phase', 'start_date', 'completion_date', 'why_stopped',
            'enrollment_count', 'study_type', 'lead_sponsor', 'lead_sponsor_class']) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN COLUMNS([
            'nct_id', 'brief_title', 'therapeutic_area_search_term', 'conditions',
            'overall_status', 'phase', 'start_date', 'completion_date', 'why_stopped',
            'enrollment_count', 'study_type', 'lead_sponsor', 'lead_sponsor_class']) END AS "\0"
    FROM raw_rows
)
SELECT *,
    CASE WHEN regexp_full_match(start_date, '\d{4}(-\d{1,2}){0,2}') AND start_date >= '0001'
        THEN try_strptime(start_date, ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
    END AS start_date_parsed,
    CASE WHEN regexp_full_match(completion_date, '\d{4}(-\d{1,2}){0,2}')
        AND completion_date >= '0001'
        THEN try_strptime(completion_date, ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
    END AS completion_date_parsed,
    (completion_date_parsed - start_date_parsed)::INT AS duration_days,
    CASE WHEN regexp_full_match(enrollment_count, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(enrollment_count AS DOUBLE))
        THEN try_cast(enrollment_count AS DOUBLE)
    END AS enrollment_number
FROM blanked
