SELECT table_name, _source_file, _loaded_at, count(*) AS row_count, count(*) - count(id) AS null_ids
FROM (
    SELECT 'RAW_PATIENTS' AS table_name, patient_id AS id, _source_file, _loaded_at FROM bronze_patients
    UNION ALL SELECT 'RAW_PROVIDERS', provider_id, _source_file, _loaded_at FROM bronze_providers
    UNION ALL SELECT 'RAW_VACCINATIONS', vaccination_id, _source_file, _loaded_at FROM bronze_vaccinations
)
GROUP BY ALL
