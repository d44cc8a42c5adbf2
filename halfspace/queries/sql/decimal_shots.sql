-- The clean shots with their expected goals as decimals, and their added value where they were not blocked.
SELECT *, CASE WHEN shot_type NOT IN ('block') THEN xgot - xg END AS sav
FROM (
    SELECT * REPLACE (xg::VARCHAR::DECIMAL(36, 18) AS xg, xgot::VARCHAR::DECIMAL(36, 18) AS xgot)
    FROM {{silver_shots}}
)
