-- uses: described_trials
WITH observed AS (
    SELECT phase_clean,
        (least(completion_date_parsed, DATE '2026-01-01') - start_date_parsed)::INT AS day_no,
        terminated_flag = 1 AND completion_date_parsed <= DATE '2026-01-01' AS is_stop
    FROM described_trials
    WHERE duration_months IS NOT NULL AND phase IS NOT NULL
        AND start_date_parsed <= DATE '2026-01-01'
),
steps AS (
    SELECT phase_clean, day_no,
        (SELECT count(*) FROM observed o
            WHERE o.phase_clean = s.phase_clean AND o.day_no >= s.day_no) AS n_at_risk,
        count(*) AS n_stops
    FROM observed s WHERE is_stop GROUP BY phase_clean, day_no
)
SELECT *,
    product(1 - n_stops / n_at_risk) OVER (PARTITION BY phase_clean ORDER BY day_no) AS survival
FROM steps
