WITH cells AS (
    SELECT season_id, team_name, xt_zona_x_origen AS zone_x, xt_zona_y_origen AS zone_y, count() AS actions,
        sum(xt_delta::DECIMAL(18, 5))::DOUBLE AS xt_created, sum(xt_turnover_risk::DECIMAL(18, 5))::DOUBLE AS xt_risked
    FROM {{silver_actions}}
    WHERE team_name IS NOT NULL AND zone_x + zone_y IS NOT NULL
    GROUP BY ALL
)
SELECT *, xt_created / nullif(sum(xt_created) OVER (PARTITION BY season_id, team_name), 0) AS team_share FROM cells
