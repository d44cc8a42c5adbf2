WITH sums AS (
    SELECT season_id, player_id, count() AS shots_total, count() FILTER (shot_type = 'goal') AS goals_total,
        sum(xg)::VARCHAR::DOUBLE AS xg_total, sum(xgot)::VARCHAR::DOUBLE AS xgot_total,
        goals_total - xg_total AS finishing_skill_total,
        sum(sav)::VARCHAR::DOUBLE AS sav_total, sav_total / count(sav) AS sav_per_shot
    FROM {{decimal_shots}} JOIN {{current_calendar}} USING (match_id)
    GROUP BY season_id, player_id
)
SELECT player.*, ifnull(COLUMNS('.*_(total|per_shot)$'), 0) AS "\0",
    round(ifnull(COLUMNS('(.*)_total$'), 0) / total_minutes * 90, 3) + 0 AS "\1_p90"
FROM {{player_identity}} player LEFT JOIN sums USING (season_id, player_id)
WHERE total_minutes >= 90 AND position != 'G'
