-- uses: explained_stops
SELECT nct_id, therapeutic_area_search_term, stop_reason_category, why_stopped,
    row_number() OVER (stratum ORDER BY sha256(nct_id))::INT AS draw_no,
    count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM explained_stops
WHERE nct_id NOT IN (SELECT nct_id FROM reason_labels WHERE category IS NOT NULL)
WINDOW stratum AS (PARTITION BY area, stop_reason_category)
QUALIFY draw_no <= 20
