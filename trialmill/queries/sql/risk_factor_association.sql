-- uses: described_trials
WITH observed AS (
    UNPIVOT (
        SELECT terminated_flag AS flag, area, phase, lead_sponsor_class AS sponsor_class,
            enrollment_bucket, year(start_date_parsed)::VARCHAR AS start_year
        FROM described_trials
    ) ON COLUMNS(* EXCLUDE (flag)) INTO NAME factor VALUE level
),
cells AS (
    SELECT factor, level, flag, coalesce(n, 0) AS n, n_level * n_flag / n_factor AS expected
    FROM (SELECT factor, level, count(*) AS n_level FROM observed GROUP BY ALL)
    JOIN (SELECT factor, flag, count(*) AS n_flag FROM observed GROUP BY ALL) USING (factor)
    JOIN (SELECT factor, count(*) AS n_factor FROM observed GROUP BY ALL) USING (factor)
    LEFT JOIN (SELECT *, count(*) AS n FROM observed GROUP BY ALL) USING (factor, level, flag)
)
SELECT factor, coalesce(sum(n), 0)::BIGINT AS n_trials, count(DISTINCT level)::INT AS n_levels,
    CASE WHEN n_levels > 1 AND count(DISTINCT flag) > 1 THEN sum((n - expected) ** 2 / expected)
    END AS chi_square,
    sqrt(chi_square / n_trials) AS cramers_v
FROM unnest(['area', 'phase', 'sponsor_class', 'enrollment_bucket', 'start_year']) AS f (factor)
LEFT JOIN cells USING (factor)
GROUP BY factor
