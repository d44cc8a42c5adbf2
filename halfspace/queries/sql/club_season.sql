SELECT * EXCLUDE (grain) FROM {{season_rates}} WHERE grain = 'club'
