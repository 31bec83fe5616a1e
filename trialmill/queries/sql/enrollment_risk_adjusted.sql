-- uses: described_trials
WITH cells AS (
    SELECT area, phase, enrollment_bucket, count(*) AS n, sum(terminated_flag) AS s
    FROM described_trials WHERE phase IS NOT NULL GROUP BY ALL
),
largest AS (SELECT * FROM cells WHERE enrollment_bucket = '500+')
SELECT c.enrollment_bucket, sum(c.n)::BIGINT AS n_trials, count(l.n)::INT AS n_strata,
    sum(c.s) / sum(c.n) / (SELECT nullif(sum(s), 0) / sum(n) FROM largest) AS crude_risk_ratio,
    sum(c.s * l.n / (c.n + l.n)) / nullif(sum(l.s * c.n / (c.n + l.n)), 0) AS adjusted_risk_ratio
FROM cells c LEFT JOIN largest l ON l.area IS NOT DISTINCT FROM c.area AND l.phase = c.phase
WHERE c.enrollment_bucket <> '500+'
GROUP BY c.enrollment_bucket
