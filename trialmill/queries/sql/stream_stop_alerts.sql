-- uses: clean_versions reason_categories watched_ids
SELECT watchlist_id, nct_id, update_id, changed_at, overall_status, stop_reason_category
FROM clean_versions
JOIN watched_ids USING (nct_id)
LEFT JOIN reason_categories USING (why_stopped)
WHERE is_trial AND terminated_flag = 1 AND nct_id NOT IN (
    SELECT nct_id FROM trials_raw WHERE overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED'))
QUALIFY version_no = min(version_no) OVER (PARTITION BY nct_id)
