-- uses: normalize_missing_values
WITH before AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM trials_raw) ON COLUMNS(*)),
after AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM normalize_missing_values) ON COLUMNS(*))
SELECT name AS column_name,
    (SELECT count(*) FROM trials_raw) - after.value AS n_missing,
    before.value - after.value AS n_tokens
FROM before JOIN after USING (name)
