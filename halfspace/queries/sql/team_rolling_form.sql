SELECT season_id, team_name, row_number() OVER so_far::INT AS match_no, round, match_id, team_side,
    sum(earned) OVER so_far::BIGINT AS points_to_date,
    count() OVER lately AS form_matches,
    sum(earned) OVER lately::BIGINT AS form_points,
    sum(xg_diff::DECIMAL(28, 4)) OVER lately::DOUBLE / form_matches AS form_xg_diff,
    sum(xt_total::DECIMAL(28, 4) - xt_conceded::DECIMAL(28, 4)) OVER lately::DOUBLE / form_matches AS form_xt_diff
FROM (SELECT *, if(match_result = 'W', 3, if(match_result = 'D', 1, 0)) AS earned FROM {{gold_team_match}})
WHERE team_name IS NOT NULL AND goals_against IS NOT NULL
WINDOW so_far AS (PARTITION BY season_id, team_name ORDER BY round, match_id, team_side),
    lately AS (PARTITION BY season_id, team_name ORDER BY round, match_id, team_side ROWS 4 PRECEDING)
