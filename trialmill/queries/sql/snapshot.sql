-- The raw snapshot, as the input of cleaning.
SELECT * FROM trials_raw
