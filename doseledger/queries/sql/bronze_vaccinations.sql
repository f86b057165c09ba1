SELECT
    fields[1] AS vaccination_id, fields[2] AS patient_id, fields[3] AS provider_id, fields[4] AS vaccine_brand,
    fields[5] AS antigen, fields[6] AS dose_number, fields[7] AS batch_number, fields[8] AS administration_date,
    fields[9] AS reporting_date, fields[10] AS administration_site, fields[11] AS route, fields[12] AS nip_funded,
    fields[13] AS school_program, fields[14] AS vial_serial_number, loaded_at AS _loaded_at, file_name AS _source_file
FROM landed_records
WHERE contains(file_name, 'vaccinations') AND is_record AND readable
