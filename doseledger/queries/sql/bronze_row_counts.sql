SELECT 'RAW_PATIENTS' AS table_name, count(*) AS row_count FROM raw_patients
UNION ALL SELECT 'RAW_PROVIDERS', count(*) FROM raw_providers
UNION ALL SELECT 'RAW_VACCINATIONS', count(*) FROM raw_vaccinations
