SELECT * EXCLUDE (grain) FROM {{season_grains}} WHERE grain != 'club'
