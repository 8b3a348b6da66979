-- The first refresh of an empty target.
SELECT model_name, true AS rebuilt, 'not_recorded' AS reason, row_count, tests_warned FROM {warehouse_build}
WHERE materialization = 'table'
