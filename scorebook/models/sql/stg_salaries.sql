SELECT * EXCLUDE (loaded_at), salary / 1e6 AS salary_millions, coalesce(year >= 2020, false) AS is_post_covid
FROM raw_salaries
