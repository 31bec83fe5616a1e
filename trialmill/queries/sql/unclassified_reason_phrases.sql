-- uses: explained_stops
WITH found AS (
    SELECT DISTINCT nct_id, stop_reason_category = 'Other/unspecified' AS unclassified,
        array_to_string(words[i:i + n - 1], ' ') AS phrase, n AS n_words
    FROM (
        SELECT *, generate_subscripts(words, 1) AS i
        FROM (
            SELECT *, regexp_extract_all(lower(why_stopped), '[\p{L}\p{Nd}]+') AS words
            FROM explained_stops
        )
    ), unnest([1, 2, 3]) AS lengths (n)
    WHERE i + n - 1 <= len(words)
)
SELECT phrase, n_words, count(*) FILTER (unclassified) AS n_unclassified,
    count(*) FILTER (NOT unclassified) AS n_classified,
    n_unclassified / count(*) AS unclassified_share
FROM found
GROUP BY 1, 2
HAVING n_unclassified >= 3
