-- uses: landed_studies
SELECT pull_id, area, page_no, pos, nct_id, brief_title, enrollment_count, n_phases, n_conditions
FROM landed_studies
