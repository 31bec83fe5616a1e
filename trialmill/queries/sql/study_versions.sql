-- The snapshot rows followed by the distinct updates.
SELECT NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at, NULL::TIMESTAMP AS pulled_at,
    false AS is_removed, *
FROM trials_raw
UNION ALL
SELECT DISTINCT * FROM study_updates
