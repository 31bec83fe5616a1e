-- uses: explained_stops
SELECT nct_id, why_stopped, stop_reason_category AS keyword_category,
    coalesce(arg_min(rule_category, priority), 'Other/unspecified') AS revised_category
FROM (
    SELECT *, regexp_replace(
        lower(why_stopped),
        '(^|[^\p{L}\p{Nd}])(no|not|without)[^\p{L}\p{Nd}.,;\n][^.,;\n]*', '.', 'g') AS affirmed
    FROM explained_stops
)
LEFT JOIN stop_keywords ON contains(affirmed, keyword)
GROUP BY 1, 2, 3
HAVING revised_category <> keyword_category
