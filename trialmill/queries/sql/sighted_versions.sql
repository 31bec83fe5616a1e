-- The raw snapshot and each study's first hit in each pull, with the whole row also as one value.
-- uses: landed_studies
SELECT *, struct_pack(nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    phase, start_date, completion_date, why_stopped, enrollment_count, study_type, lead_sponsor,
    lead_sponsor_class) AS sighted
FROM (
    SELECT * FROM trials_raw
    UNION ALL BY NAME (
        SELECT landed_studies.*, requested_at AS pulled_at
        FROM landed_studies JOIN landed_pages USING (response_id)
        WHERE landed_studies.accepted AND area_rank > 0
        QUALIFY row_number() OVER (
            PARTITION BY nct_id, landed_studies.pull_id
            ORDER BY area_rank, landed_studies.page_no, pos) = 1))
