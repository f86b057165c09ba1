FROM landed.refresh_all_tables
UNION ALL SELECT 'BRONZE.' || table_name, row_count FROM landed.bronze_row_counts
