-- uses: condition_pairs termination_by_condition
WITH RECURSIVE links AS (
    SELECT condition_a AS a, condition_b AS b FROM condition_pairs
    WHERE 20 * n_both >= n_a + n_b - n_both
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT condition_name, condition_name AS root FROM termination_by_condition
    UNION SELECT b, root FROM reached JOIN edges ON a = condition_name
),
roots AS (SELECT condition_name, min(root) AS root FROM reached GROUP BY 1),
families AS (
    SELECT root, first(condition_name ORDER BY total_trials DESC, condition_name) AS family_name,
        count(DISTINCT condition_name) AS family_size, count(DISTINCT nct_id) AS family_trials,
        count(DISTINCT nct_id) FILTER (terminated_flag = 1) AS family_terminated
    FROM roots
    JOIN termination_by_condition USING (condition_name)
    JOIN condition_mentions USING (condition_name)
    GROUP BY root
)
SELECT * EXCLUDE (root) FROM roots JOIN families USING (root)
