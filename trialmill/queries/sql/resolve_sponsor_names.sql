-- uses: clean_trials
WITH RECURSIVE names AS (
    SELECT lead_sponsor, count(*) AS n_trials,
        regexp_extract_all(lower(lead_sponsor), '[\p{L}\p{Nd}]+') AS words,
        coalesce(array_to_string(if(words[1] = 'the', words[2:], words), ''), '') AS plain
    FROM clean_trials WHERE lead_sponsor IS NOT NULL GROUP BY lead_sponsor
),
-- A name's plain form, and that form with a wildcard over or between its characters.
patterns AS (
    SELECT lead_sponsor, plain AS pattern FROM names WHERE plain <> ''
    UNION
    SELECT lead_sponsor, left(plain, i) || '?' || substr(plain, i + 1 + skipped)
    FROM (
        SELECT *, unnest(generate_series(0, length(plain))) AS i
        FROM names WHERE length(plain) >= 12
    ), unnest([0, 1]) AS widths (skipped)
),
edges AS (
    SELECT DISTINCT x.lead_sponsor AS a, y.lead_sponsor AS b
    FROM patterns x JOIN patterns y USING (pattern)
),
reached AS (
    SELECT lead_sponsor, lead_sponsor AS root FROM names
    UNION SELECT b, root FROM reached JOIN edges ON a = lead_sponsor
)
SELECT lead_sponsor, n_trials,
    first_value(lead_sponsor) OVER (g ORDER BY n_trials DESC, lead_sponsor) AS canonical_sponsor,
    count(*) OVER g AS n_spellings, (sum(n_trials) OVER g)::BIGINT AS organisation_trials
FROM names
JOIN (SELECT lead_sponsor, min(root) AS root FROM reached GROUP BY 1) USING (lead_sponsor)
WINDOW g AS (PARTITION BY root)
