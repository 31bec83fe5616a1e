-- uses: clean_trials
WITH triples AS (
    SELECT DISTINCT nct_id, lead_sponsor, array_to_string(words[i:i + 2], ' ') AS triple
    FROM (
        SELECT *, generate_subscripts(words, 1) AS i
        FROM (
            SELECT *, regexp_extract_all(lower(brief_title), '[\p{L}\p{Nd}]+') AS words
            FROM clean_trials
        )
    )
    WHERE i + 2 <= len(words)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY nct_id) AS n FROM triples)
SELECT a.nct_id AS nct_id_a, b.nct_id AS nct_id_b, lead_sponsor,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (lead_sponsor, triple)
WHERE a.nct_id < b.nct_id
GROUP BY a.nct_id, b.nct_id, lead_sponsor, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
