-- uses: clean_versions
WITH runs AS (
    SELECT nct_id, state, min(version_no) AS opened, count(*) AS n_versions,
        first(changed_at ORDER BY version_no) AS valid_from
    FROM (
        SELECT *, if(is_removed, 'REMOVED', coalesce(overall_status, 'MISSING')) AS state,
            version_no - row_number() OVER (PARTITION BY nct_id, state ORDER BY version_no) AS run
        FROM clean_versions
    )
    GROUP BY nct_id, state, run
)
SELECT nct_id, row_number() OVER w::INT AS period_no, state, valid_from,
    lead(valid_from) OVER w AS valid_to, n_versions
FROM runs
WINDOW w AS (PARTITION BY nct_id ORDER BY opened)
