SELECT * EXCLUDE (scope, cohort_size, xgot_p90, sav_p90) FROM {{cohort_percentiles}} WHERE scope = 'season'
