WITH versions AS (
    SELECT *, NOT is_removed AND overall_status IS NOT DISTINCT FROM 'SUSPENDED' AS on_hold,
        row_number() OVER w AS place, lag(on_hold, 1, false) OVER w AS was_on_hold
    FROM (SELECT DISTINCT * FROM study_updates)
    WINDOW w AS (PARTITION BY nct_id ORDER BY changed_at, update_id)
)
SELECT s.update_id, s.nct_id, s.changed_at AS suspended_at, e.changed_at AS ended_at,
    CASE WHEN e.update_id IS NULL THEN if(
            (SELECT max(changed_at) FROM study_updates) > s.changed_at + INTERVAL 720 HOUR,
            'overdue', 'pending')
        WHEN e.is_removed THEN 'removed'
        WHEN e.overall_status IN ('TERMINATED', 'WITHDRAWN') THEN 'stopped'
        WHEN e.overall_status = 'COMPLETED' THEN 'completed'
        WHEN e.overall_status IN ('RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING')
            THEN 'resumed'
        ELSE 'other'
    END AS outcome
FROM (SELECT * FROM versions WHERE on_hold AND NOT was_on_hold) s
ASOF LEFT JOIN (SELECT * FROM versions WHERE NOT on_hold) e
    ON e.nct_id = s.nct_id AND s.place < e.place
