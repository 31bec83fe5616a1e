-- uses: explained_stops
WITH RECURSIVE wordings AS (
    SELECT words, array_to_string(words, ' ') AS wording, count(*) AS n_trials
    FROM (
        SELECT regexp_extract_all(lower(why_stopped), '[\p{L}\p{Nd}]+') AS words
        FROM explained_stops
    )
    WHERE len(words) > 0
    GROUP BY words
),
links AS (
    SELECT wording AS a, array_to_string(words[:i - 1] || words[i + 1:], ' ') AS b
    FROM (SELECT *, generate_subscripts(words, 1) AS i FROM wordings WHERE len(words) > 2)
    WHERE b IN (SELECT wording FROM wordings)
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT wording, wording AS root FROM wordings
    UNION SELECT b, root FROM reached JOIN edges ON a = wording WHERE root < b
)
SELECT wording, n_trials,
    first_value(wording) OVER (g ORDER BY n_trials DESC, wording) AS group_wording,
    count(*) OVER g AS group_size, (sum(n_trials) OVER g)::BIGINT AS group_trials
FROM wordings JOIN (SELECT wording, min(root) AS root FROM reached GROUP BY 1) USING (wording)
WINDOW g AS (PARTITION BY root)
