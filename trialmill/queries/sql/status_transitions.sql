-- uses: trial_status_history
SELECT a.state AS from_state, b.state AS to_state, count(*) AS n_moves,
    count(DISTINCT a.nct_id) AS n_studies,
    count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share,
    avg(epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 86400e6 AS avg_days_before_move
FROM trial_status_history a
JOIN trial_status_history b ON b.nct_id = a.nct_id AND b.period_no = a.period_no + 1
GROUP BY a.state, b.state
