-- Counts and rate per value of each reported factor, per area and phase, and for all trials.
-- uses: described_trials
SELECT factor, label, sublabel,
    count(*) AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
    (2000 * terminated_trials + total_trials) // (2 * total_trials) / 10 AS termination_rate_pct,
    min(enrollment_count) AS smallest
FROM described_trials t,
LATERAL (VALUES
    ('all', 'all', NULL),
    ('area', t.area, NULL),
    ('phase', t.phase, NULL),
    ('area and phase', t.area, t.phase),
    ('class', t.lead_sponsor_class, NULL),
    ('size', t.enrollment_bucket, NULL)
) AS factors (factor, label, sublabel)
GROUP BY factor, label, sublabel
