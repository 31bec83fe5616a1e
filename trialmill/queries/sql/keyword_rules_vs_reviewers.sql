-- uses: explained_stops
WITH newest AS (
    SELECT DISTINCT ON (nct_id) nct_id, category FROM reason_labels WHERE category IS NOT NULL
    ORDER BY labeled_at DESC, label_id DESC
)
SELECT stop_reason_category AS keyword_category, category AS reviewer_category,
    count(*) AS n_trials,
    count(*) / sum(count(*)) OVER (PARTITION BY stop_reason_category) AS share_of_keyword_category,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share_of_reviewer_category
FROM explained_stops JOIN newest USING (nct_id)
GROUP BY stop_reason_category, category
