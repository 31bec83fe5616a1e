-- uses: explained_stops
SELECT nct_id, min(rule_id) AS rule_id,
    coalesce(arg_min(category, rule_id), 'Other/unspecified') AS new_category,
    count(rule_id)::INT AS n_rules_matched
FROM (SELECT * FROM explained_stops WHERE stop_reason_category = 'Other/unspecified')
LEFT JOIN reason_rules ON keyword <> '' AND contains(
    translate(why_stopped, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
GROUP BY nct_id
