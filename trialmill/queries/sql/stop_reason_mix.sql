-- uses: explained_stops
WITH valued AS (
    UNPIVOT (
        SELECT stop_reason_category, area, phase, lead_sponsor_class AS sponsor_class,
            printf('%04d', year(completion_date_parsed)) AS completion_year
        FROM explained_stops
    ) ON COLUMNS(* EXCLUDE (stop_reason_category)) INTO NAME factor VALUE factor_value
)
SELECT factor, factor_value, stop_reason_category, count(*) AS n_trials,
    count(*) / sum(count(*)) OVER (PARTITION BY factor, factor_value) AS share,
    share * sum(count(*)) OVER (PARTITION BY factor)
        / sum(count(*)) OVER (PARTITION BY factor, stop_reason_category) AS lift
FROM valued
GROUP BY 1, 2, 3
