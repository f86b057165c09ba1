SELECT dt, stored."rows" AS rows_before, delivered."rows" AS rows_after
FROM refresh_all_tables AS stored JOIN delivered.refresh_all_tables AS delivered USING (dt)
