-- uses: upsert_trials
SELECT * FROM upsert_trials
