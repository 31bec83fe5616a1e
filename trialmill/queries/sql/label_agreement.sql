WITH opinions AS (
    SELECT DISTINCT ON (nct_id, reviewer) nct_id, reviewer, category
    FROM reason_labels WHERE category IS NOT NULL
    ORDER BY labeled_at DESC, label_id DESC
)
SELECT a.category, count(DISTINCT (a.nct_id, a.reviewer)) AS n_labels,
    count(b.category) AS n_second_opinions,
    count(*) FILTER (a.category = b.category) AS n_agreeing,
    avg((a.category = b.category)::INT) AS agreement
FROM opinions a LEFT JOIN opinions b ON b.nct_id = a.nct_id AND b.reviewer <> a.reviewer
GROUP BY 1
