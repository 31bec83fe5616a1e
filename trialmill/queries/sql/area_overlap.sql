-- uses: page_studies
WITH found AS (
    SELECT area, list(DISTINCT nct_id) AS ids FROM page_studies WHERE nct_id IS NOT NULL GROUP BY 1
)
SELECT a.area AS area_a, b.area AS area_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
    len(list_intersect(a.ids, b.ids)) AS n_both, n_both / (n_a + n_b - n_both) AS jaccard
FROM found a JOIN found b ON a.area < b.area
