WITH sums AS (
    SELECT match_id, player_id, sum(adjusted) AS xt_total,
        sum(adjusted) FILTER (event_category = 'passes') AS xt_passes,
        sum(adjusted) FILTER (type = 'ball-carry') AS xt_carries,
        sum(gain) AS xt_first_model
    FROM {{valued_events}}
    GROUP BY ALL
)
SELECT lineup.*, round(ifnull(COLUMNS('^xt_.*'), 0), 4)::DOUBLE AS "\0"
FROM {{silver_lineups}} lineup LEFT JOIN sums USING (match_id, player_id)
