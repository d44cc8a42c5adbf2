SELECT * EXCLUDE (grain, xgot_p90, sav_p90) FROM {{season_rates}} WHERE grain != 'club'
