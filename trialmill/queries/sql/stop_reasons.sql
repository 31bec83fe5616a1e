-- uses: explained_stops
SELECT stop_reason_category, count(*) AS n_trials,
    row_number() OVER (ORDER BY count(*) DESC, stop_reason_category)::INT AS row_no
FROM explained_stops
GROUP BY stop_reason_category
