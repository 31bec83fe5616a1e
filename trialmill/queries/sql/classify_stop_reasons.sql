-- uses: explained_stops
SELECT nct_id, why_stopped, stop_reason_category FROM explained_stops
