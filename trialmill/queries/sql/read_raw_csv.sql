WITH lines AS (
    SELECT file_id, regexp_extract_all(content || chr(10), '(?:"[^"]*"|[^"\n])*\n') AS texts
    FROM csv_extracts
),
records AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS f
    FROM (
        SELECT file_id, generate_subscripts(texts, 1) AS line_no,
            regexp_replace(unnest(texts), '\r?\n$', '') AS record
        FROM lines
    )
    WHERE record <> ''
)
SELECT file_id, f[1] AS nct_id, f[2] AS brief_title, f[3] AS therapeutic_area_search_term,
    f[4] AS conditions, f[5] AS overall_status, f[6] AS phase, f[7] AS start_date,
    f[8] AS completion_date, f[9] AS why_stopped, f[10] AS enrollment_count, f[11] AS study_type,
    f[12] AS lead_sponsor, f[13] AS lead_sponsor_class
FROM records
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY len(f) <= 13 AND row_number() OVER in_file > 1
    AND first_value(f) OVER in_file = [
            'nct_id', 'brief_title', 'therapeutic_area_search_term', 'conditions',
            'overall_status', 'phase', 'start_date', 'completion_date', 'why_stopped',
            'enrollment_count', 'study_type', 'lead_sponsor', 'lead_sponsor_class']
