-- The calendar for the run date 2024-10-01.
SELECT day::DATE AS date_day FROM range(DATE '2014-10-01', DATE '2025-10-01', INTERVAL 1 DAY) AS days(day)
