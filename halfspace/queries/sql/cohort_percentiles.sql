-- Percentiles for three kinds of cohort: a position in a 'season', a position 'anywhere', and per 'club' in a season.
WITH regulars AS (
    FROM {{season_rates}} WHERE total_minutes >= 180
), cohorts AS (
    SELECT *, unnest(if(grain = 'club', ['club'], ['season', 'anywhere'])) AS scope
    FROM regulars
    WHERE grain = 'club' OR grain = 'position' AND position != 'G'
), shares AS (
    SELECT * EXCLUDE (grain), count() OVER peers AS cohort_size,
        percent_rank() OVER (peers ORDER BY xt_p90) AS share_xt,
        percent_rank() OVER (peers ORDER BY prog_passes_p90) AS share_prog_passes,
        percent_rank() OVER (peers ORDER BY passes_p90) AS share_passes_vol,
        percent_rank() OVER (peers ORDER BY pass_accuracy_pct) AS share_pass_acc,
        percent_rank() OVER (peers ORDER BY key_passes_p90) AS share_key_passes,
        percent_rank() OVER (peers ORDER BY dribbles_p90) AS share_dribbles,
        percent_rank() OVER (peers ORDER BY recoveries_p90) AS share_recoveries,
        percent_rank() OVER (peers ORDER BY interceptions_p90) AS share_interceptions,
        percent_rank() OVER (peers ORDER BY tackles_won_p90) AS share_tackles_won,
        percent_rank() OVER (peers ORDER BY clearances_p90) AS share_clearances,
        percent_rank() OVER (peers ORDER BY shots_p90) AS share_shots,
        percent_rank() OVER (peers ORDER BY xg_p90) AS share_xg,
        percent_rank() OVER (peers ORDER BY ifnull(risk_reward_ratio, 0)) AS share_decision_making,
        if(shots_total > 0, percent_rank() OVER (shooters ORDER BY sav_per_shot), NULL) AS share_sav_quality
    FROM cohorts
    WINDOW peers AS (PARTITION BY scope, position, if(scope = 'anywhere', 0, season_id)),
        shooters AS (PARTITION BY scope, position, if(scope = 'anywhere', 0, season_id), shots_total > 0)
)
SELECT COLUMNS(lambda name: name NOT LIKE 'share_%'), round(COLUMNS('^share_(.*)') * 100, 1) AS "pct_\1" FROM shares
