-- uses: starts_by_year
WITH counted AS (SELECT #1 AS area, start_year::INT AS y, trials_started AS n FROM starts_by_year),
years AS (SELECT area, unnest(generate_series(min(y), max(y)))::INT AS y FROM counted GROUP BY 1),
series AS (
    SELECT years.*, coalesce(n, 0) AS n
    FROM years LEFT JOIN counted c ON c.area IS NOT DISTINCT FROM years.area AND c.y = years.y
)
SELECT area AS therapeutic_area_search_term, y AS start_year, n AS trials_started,
    100 * (n - lag(n) OVER w) / nullif(lag(n) OVER w, 0) AS growth_pct,
    avg(n) OVER (w ROWS 2 PRECEDING) AS moving_avg_3y,
    (sum(n) OVER w)::BIGINT AS cumulative_trials
FROM series
WINDOW w AS (PARTITION BY area ORDER BY y)
