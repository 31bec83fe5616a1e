-- uses: explained_stops
SELECT keyword, rule_category, count(nct_id) AS n_matched,
    count(*) FILTER (stop_reason_category = rule_category) AS n_won,
    n_matched - n_won AS n_overruled,
    count(nct_id) FILTER (n_keywords = 1) AS n_sole
FROM (
    SELECT *, count(*) OVER (PARTITION BY nct_id) AS n_keywords
    FROM stop_keywords LEFT JOIN explained_stops ON contains(lower(why_stopped), keyword)
)
GROUP BY 1, 2
