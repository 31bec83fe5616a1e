-- Each watchlist's distinct ids, trimmed and in upper case.
SELECT DISTINCT watchlist_id,
    translate(trim(nct_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS nct_id
FROM watchlists
WHERE trim(watchlists.nct_id, ' ') <> ''
