-- Every version of every study in clean form, numbered from oldest to newest.
-- uses: raw_rows=study_versions standardized_rows
SELECT *, NOT is_removed AND study_type IS NOT DISTINCT FROM 'INTERVENTIONAL' AS is_trial,
    row_number() OVER (PARTITION BY nct_id ORDER BY changed_at NULLS FIRST, update_id) AS version_no
FROM standardized_rows
