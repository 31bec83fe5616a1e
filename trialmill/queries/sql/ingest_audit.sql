-- uses: collect_studies
SELECT term AS area,
    (SELECT count(*) FROM landed_pages p WHERE accepted AND p.area = term) AS n_pages,
    (SELECT count(*) FROM landed_studies s WHERE accepted AND s.area = term) AS n_collected,
    (SELECT count(*) FROM landed_studies s WHERE accepted AND s.area = term AND nct_id IS NULL)
        AS n_without_id,
    (SELECT count(*) FROM collect_studies WHERE therapeutic_area_search_term = term) AS n_unique,
    (SELECT count(*) FROM landed_studies s WHERE accepted AND s.area = term)
        - (SELECT count(*) FROM collect_studies WHERE therapeutic_area_search_term = term)
        AS n_duplicates
FROM unnest(['oncology', 'cardiology', 'neurology', 'immunology']) AS terms (term)
