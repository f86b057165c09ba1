SELECT
    fields[1] AS provider_id, fields[2] AS provider_number, fields[3] AS provider_type, fields[4] AS practice_name,
    fields[5] AS provider_first_name, fields[6] AS provider_last_name, fields[7] AS state, fields[8] AS postcode,
    fields[9] AS phone, loaded_at AS _loaded_at, file_name AS _source_file
FROM landed_records
WHERE contains(file_name, 'providers') AND is_record AND readable
