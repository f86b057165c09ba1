SELECT file_name, line_no, line, landed_at
FROM landed_records
WHERE regexp_matches(file_name, 'patients|providers|vaccinations') AND is_record AND NOT readable
