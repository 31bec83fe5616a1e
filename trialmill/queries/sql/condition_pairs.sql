-- uses: condition_mentions
WITH counted AS (
    SELECT nct_id, condition_name, terminated_flag, count(*) OVER (PARTITION BY condition_name) AS n
    FROM condition_mentions
)
SELECT a.condition_name AS condition_a, b.condition_name AS condition_b, a.n AS n_a, b.n AS n_b,
    count(*) AS n_both, sum(a.terminated_flag)::BIGINT AS terminated_both,
    count(*) * (SELECT count(DISTINCT nct_id) FROM counted) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.nct_id = b.nct_id AND a.condition_name < b.condition_name
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3
