SELECT
    split_part(dt, '.', 2) AS name, split_part(dt, '.', 1) AS schema_name,
    '1 hour' AS target_lag, 'INCREMENTAL' AS refresh_mode, 'ACTIVE' AS scheduling_state, "rows"
FROM refresh_all_tables
ORDER BY schema_name, name
