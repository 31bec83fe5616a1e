-- The stopped trials that give a reason, with its category.
-- uses: described_trials reason_categories
SELECT * FROM described_trials JOIN reason_categories USING (why_stopped) WHERE terminated_flag = 1
