-- uses: page_studies
SELECT pull_id, area, page_no, pos, nct_id FROM page_studies WHERE page_no BETWEEN 1 AND 5
