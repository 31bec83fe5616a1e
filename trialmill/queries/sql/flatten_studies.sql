-- uses: page_studies
SELECT * EXCLUDE (area, area_rank, phases) FROM page_studies
