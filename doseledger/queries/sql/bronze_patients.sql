SELECT
    fields[1] AS patient_id, fields[2] AS medicare_number, fields[3] AS first_name, fields[4] AS last_name,
    fields[5] AS date_of_birth, fields[6] AS gender, fields[7] AS indigenous_status, fields[8] AS state,
    fields[9] AS postcode, fields[10] AS address_line1, fields[11] AS suburb, fields[12] AS phone,
    fields[13] AS email, loaded_at AS _loaded_at, file_name AS _source_file
FROM landed_records
WHERE contains(file_name, 'patients') AND is_record AND readable
