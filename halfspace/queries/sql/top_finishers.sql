SELECT season_id,
    row_number() OVER (PARTITION BY season_id ORDER BY round(finishing_skill_total, 2) DESC, player_id)::INT AS place,
    player_id, player_name, position, total_minutes, goals_total, round(xg_total, 2) + 0 AS xg,
    round(finishing_skill_total, 2) + 0 AS fin_skill, round(sav_per_shot, 3) + 0 AS sav_shot, goals_p90, xg_p90
FROM {{finishing_profiles}}
WHERE shots_total >= 3
QUALIFY place <= 5
