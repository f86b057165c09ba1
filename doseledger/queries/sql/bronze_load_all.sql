SELECT
    table_name, stored.row_count AS rows_before, landed.row_count AS rows_loaded,
    stored.row_count + landed.row_count AS row_count
FROM bronze_row_counts AS stored JOIN landed.bronze_row_counts AS landed USING (table_name)
