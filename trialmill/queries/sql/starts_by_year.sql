-- uses: described_trials
SELECT area AS therapeutic_area_search_term, printf('%04d', started) AS start_year,
    count(*) AS trials_started,
    row_number() OVER (ORDER BY started, area NULLS FIRST)::INT AS row_no
FROM (SELECT area, year(start_date_parsed) AS started FROM described_trials)
WHERE started IS NOT NULL
GROUP BY area, started
