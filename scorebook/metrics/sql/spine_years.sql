SELECT DISTINCT date_trunc('year', date_day)::DATE AS season_date FROM {default_spine}
