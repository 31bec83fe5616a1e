-- The category of every distinct reason in standardized_rows.
-- uses: stop_keywords
SELECT why_stopped,
    coalesce(arg_min(rule_category, priority), 'Other/unspecified') AS stop_reason_category
FROM (SELECT DISTINCT why_stopped FROM standardized_rows WHERE why_stopped IS NOT NULL)
LEFT JOIN stop_keywords ON contains(lower(why_stopped), keyword)
GROUP BY why_stopped
