WITH run AS (SELECT max(loaded_at)::DATE AS run_date FROM raw_game_stats)
SELECT day::DATE AS date_day
FROM range(DATE '2000-01-01', DATE '2030-01-01', INTERVAL 1 DAY) AS days(day)
WHERE day >= (SELECT run_date - INTERVAL 10 YEAR FROM run) AND day < (SELECT run_date + INTERVAL 1 YEAR FROM run)
