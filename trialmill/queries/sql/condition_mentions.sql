-- One row per trial and each of its distinct conditions.
-- uses: described_trials
SELECT DISTINCT t.*, lower(trim(piece, ' ')) AS condition_name
FROM described_trials t, unnest(string_split(conditions, ';')) AS pieces (piece)
WHERE lower(trim(piece, ' ')) NOT IN ('', 'unspecified')
